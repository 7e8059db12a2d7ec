-- The supplier id of every vendor and department name. Murmur3 with seed 42, written out in 32-bit arithmetic.
WITH names AS (
    SELECT vendor AS name FROM shipments_raw WHERE vendor IS NOT NULL
    UNION SELECT coalesce(department_name, 'UNKNOWN') FROM procurement_raw
), octets AS (
    SELECT name, strlen(name) AS size,
        [('0x' || hex(encode(name))[2 * i + 1:2 * i + 2])::INT::HUGEINT FOR i IN range(strlen(name))] AS b
    FROM names
), blocks AS (
    SELECT name, size,
        [b[4 * i + 1] + (b[4 * i + 2] << 8) + (b[4 * i + 3] << 16) + (b[4 * i + 4] << 24) FOR i IN range(size // 4)]
        || [if(x < 128, x, x + 4294967040) FOR x IN b[size // 4 * 4 + 1:]] AS words
    FROM octets
), scrambled AS (
    SELECT name, size,
        [(((k << 15) | (k >> 17)) * 461845907) & 4294967295 FOR k IN [(w * 3432918353) & 4294967295 FOR w IN words]]
            AS ks
    FROM blocks
), mixed AS (
    SELECT name, xor(size::HUGEINT, list_reduce([42::HUGEINT] || ks,
        lambda h, k: (((xor(h, k) << 13) | (xor(h, k) >> 19)) * 5 + 3864292196) & 4294967295)) AS h
    FROM scrambled
), spread_once AS (SELECT name, (xor(h, h >> 16) * 2246822507) & 4294967295 AS h FROM mixed),
spread_twice AS (SELECT name, (xor(h, h >> 13) * 3266489909) & 4294967295 AS h FROM spread_once),
hashed AS (SELECT name, xor(h, h >> 16) AS h FROM spread_twice)
SELECT name, 'SUP-' || left(least(h, 4294967296 - h)::VARCHAR, 6) AS supplier_id FROM hashed
