-- The daily index with each document filed under its event day; per device
-- and day the document from the earliest-named index (then id) is kept.
SELECT 'dau_info_' || dt AS _index, mid AS _id, mid, uid, ar, ch, vc, dt, hr, ts
FROM dau_docs
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY _index, _id) = 1
