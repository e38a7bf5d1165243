-- uses: records_with_study
WITH metrics AS (
    UNPIVOT records_with_study
    ON mapping_rate, properly_paired_rate, duplicate_rate, singleton_rate, insert_size_mean
    INTO NAME metric VALUE metric_value
),
centred AS (
    SELECT sample_id, metric, study, metric_value, median(metric_value) OVER peers AS study_median
    FROM metrics
    WINDOW peers AS (PARTITION BY study, metric)
    QUALIFY count(*) OVER peers >= 5
),
scaled AS (
    SELECT *, median(abs(metric_value - study_median)) OVER (PARTITION BY study, metric) AS mad FROM centred
)
SELECT *, 0.6745 * (metric_value - study_median) / mad AS score FROM scaled WHERE mad > 0 AND abs(score) > 3.5
