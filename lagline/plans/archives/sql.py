"""Reference SQL for the archive reports, limited to what can be computed without extracting the archives."""

ARCHIVE_TYPES = """
SELECT archive_id, content,
       CASE WHEN bytes IS NULL THEN 'missing' WHEN hex(bytes) LIKE '377ABCAF271C%' THEN '7z'
            WHEN left(hex(bytes), 8) IN ('504B0304', '504B0506', '504B0708') THEN 'zip'
            ELSE 'unknown' END AS archive_type,
       octet_length(bytes) AS n_bytes, left(hex(bytes), 32) AS signature
FROM (SELECT archive_id, 'history' AS content, history AS bytes FROM daily_archives
      UNION ALL SELECT archive_id, 'timetable', timetable FROM daily_archives)
"""
