-- MD5 group of every feed user: the 128-bit digest of '<id>-exp_1' modulo 5, folded 32 bits at a time.
WITH u AS (SELECT DISTINCT user_id, md5(CAST(user_id AS VARCHAR) || '-exp_1') AS h FROM feed_actions),
c AS (SELECT user_id,
             CAST(('0x' || substr(h, 1, 8)) AS UBIGINT) AS c1, CAST(('0x' || substr(h, 9, 8)) AS UBIGINT) AS c2,
             CAST(('0x' || substr(h, 17, 8)) AS UBIGINT) AS c3, CAST(('0x' || substr(h, 25, 8)) AS UBIGINT) AS c4 FROM u)
SELECT user_id, CAST(((((((c1 % 5) * 4294967296 + c2) % 5) * 4294967296 + c3) % 5) * 4294967296 + c4) % 5 AS INTEGER) AS hash_group FROM c
