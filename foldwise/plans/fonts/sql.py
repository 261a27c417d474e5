"""DuckDB reference queries used to test the font sheet listing jobs."""

FILE_LISTING = r"""
    SELECT path, split_part(split_part(path, '/', 2), '.', 1) AS font_name,
           octet_length(content) AS size_bytes, count(*) OVER () AS n_listed
    FROM font_files WHERE regexp_full_match(path, 'pangrams/[^/]*\.bmp')"""

CLASS_SAMPLE = f"""
    SELECT path, row_number() OVER (ORDER BY md5('42:sample:' || path)) - 1 AS class_id
    FROM ({FILE_LISTING}) QUALIFY class_id < 3000"""
