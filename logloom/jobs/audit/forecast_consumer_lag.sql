-- Least-squares write and commit rates, and the lag they lead to in an hour.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
), write_rates AS (
    SELECT topic, partition_no, regr_slope(y, x / 1e6) AS write_rate, max(log_offset) + 1 AS end_offset
    FROM (
        SELECT *, log_offset - min(log_offset) OVER w AS y, epoch_us(arrival_ts) - epoch_us(min(arrival_ts) OVER w) AS x
        FROM records WINDOW w AS (PARTITION BY topic, partition_no)
    )
    GROUP BY 1, 2 HAVING count(DISTINCT arrival_ts) > 1
), commit_rates AS (
    SELECT consumer_group, topic, partition_no,
           regr_slope(y, x / 1e6) AS commit_rate, arg_max(committed_offset, commit_id) AS last_commit
    FROM (
        SELECT *, committed_offset - min(committed_offset) OVER w AS y,
               epoch_us(commit_ts) - epoch_us(min(commit_ts) OVER w) AS x
        FROM offset_commits WHERE committed_offset >= 0 WINDOW w AS (PARTITION BY consumer_group, topic, partition_no)
    )
    GROUP BY 1, 2, 3 HAVING count(DISTINCT commit_ts) > 1
)
SELECT consumer_group, topic, partition_no, write_rate, commit_rate, end_offset - last_commit AS lag_now,
       greatest(lag_now + 3600 * (write_rate - commit_rate), 0) AS lag_in_one_hour
FROM commit_rates JOIN write_rates USING (topic, partition_no)
