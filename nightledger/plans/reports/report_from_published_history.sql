-- Storing the daily rows in partitions and buckets changes no report.
SELECT * FROM {{property_year_report}}
