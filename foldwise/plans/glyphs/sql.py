"""DuckDB reference queries used to test the crop preprocessing jobs."""

_LABELLED = "SELECT * FROM glyph_crops WHERE font_id IS NOT NULL AND octet_length(pixels) = 1024"

CROP_LABELS = """
    SELECT crop_id, font_id, class_id, font_name
    FROM glyph_crops JOIN (
        SELECT font_id, (row_number() OVER (ORDER BY file_name, font_id) - 1)::INT AS class_id,
               split_part(file_name, '.', 1) AS font_name
        FROM font_catalog WHERE file_name IS NOT NULL) USING (font_id)"""

THINNED_CROPS = f"""
    WITH patterns AS (
        SELECT min(crop_id) AS crop_id, font_id,
               len([byte FOR byte IN regexp_extract_all(hex(pixels), '..') IF byte <> 'FF']) AS ink
        FROM ({_LABELLED}) GROUP BY font_id, pixels)
    SELECT crop_id, font_id,
           (row_number() OVER (PARTITION BY font_id ORDER BY crop_id))::INT AS crop_no,
           ink::INT AS ink
    FROM patterns WHERE ink >= 20 QUALIFY crop_no <= 50"""

CROP_SPLIT = f"""
    SELECT crop_id, font_id,
           CASE WHEN place <= 70 * n // 100 THEN 'train'
                WHEN place <= 70 * n // 100 + 15 * n // 100 THEN 'val' ELSE 'test' END AS split
    FROM (
        SELECT *, count(*) OVER (PARTITION BY font_id) AS n,
               row_number() OVER (PARTITION BY font_id ORDER BY md5('42:split:' || crop_id))
                   AS place
        FROM ({_LABELLED}))"""

CROP_SPLIT_COUNTS = f"""
    SELECT *, (sum(n_crops) OVER (PARTITION BY split))::BIGINT AS split_total
    FROM (
        SELECT font_id, unnest(['train', 'val', 'test']) AS split,
               unnest([count(*) FILTER (split = 'train'), count(*) FILTER (split = 'val'),
                       count(*) FILTER (split = 'test')]) AS n_crops,
               count(*) AS font_total
        FROM ({CROP_SPLIT}) GROUP BY font_id)"""

# Expected KNN predictions (k = 17) for the baseline study.
NEIGHBOUR_BASELINE = f"""
    WITH crops AS MATERIALIZED (
        SELECT crop_id, font_id, split,
               [list_sum([('0x' || byte)::INT FOR byte IN regexp_extract_all(line, '..')])::INT
                FOR line IN regexp_extract_all(hex(pixels), '.{{64}}')] AS sums
        FROM ({CROP_SPLIT}) JOIN glyph_crops USING (crop_id, font_id)),
    voters AS (
        SELECT a.crop_id, a.font_id, b.font_id AS vote
        FROM crops a JOIN crops b ON a.split = 'test' AND b.split = 'train'
        QUALIFY 17 >= row_number() OVER (
            PARTITION BY a.crop_id
            ORDER BY list_sum([abs(own[1] - own[2]) FOR own IN list_zip(a.sums, b.sums)]),
                     b.crop_id)),
    shares AS (
        SELECT crop_id, font_id, vote, count(*) / sum(count(*)) OVER (PARTITION BY crop_id) AS share
        FROM voters GROUP BY crop_id, font_id, vote)
    SELECT 'KNN' AS model, crop_id, font_id,
           first(vote ORDER BY share DESC, vote) AS predicted_font_id, max(share) AS confidence,
           coalesce(max(share) FILTER (vote = font_id), 0) AS p_true
    FROM shares GROUP BY crop_id, font_id"""
