-- uses: panel_base
-- Row counts of the labelled panel and of the split.
SELECT (SELECT count(*) FROM labeled2) AS feature_rows,
       (SELECT count(*) FROM labeled2 WHERE gdp_growth IS NULL OR inflation IS NULL) AS null_macro_rows,
       (SELECT count(*) FROM labeled2 WHERE news_sent_count IS NULL) AS no_news_rows,
       (SELECT count(*) FROM labeled2 WHERE fwd_ret_30d IS NULL) AS null_fwd_rows,
       (SELECT count(*) FROM labeled2 WHERE distress = 1) AS distress_rows,
       (SELECT count(*) FROM split) AS complete_rows,
       (SELECT count(*) FROM split WHERE split = 'train') AS train_rows,
       (SELECT count(*) FROM split WHERE split = 'test') AS test_rows,
       (SELECT count(*) FROM split WHERE split = 'train' AND distress = 1) AS train_positives,
       (SELECT count(*) FROM split WHERE split = 'test' AND distress = 1) AS test_positives
