-- uses: mart_compaction
SELECT * EXCLUDE (merged_rows) FROM mart_compaction
