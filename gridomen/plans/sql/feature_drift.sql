SELECT * REPLACE (if(abs(shift) < 1e-9, 0, shift) AS shift)
FROM (
    SELECT
        src_file,
        feature,
        count(*) AS devices,
        avg(x) AS batch_mean,
        mean AS train_mean,
        deviation AS train_deviation,
        (avg(x) - mean) / nullif(deviation, 0) AS shift
    FROM (UNPIVOT $trim_activity_outliers ON COLUMNS('__d7') INTO NAME feature VALUE x)
    LEFT JOIN $feature_profile USING (feature)
    GROUP BY src_file, feature, mean, deviation
)
