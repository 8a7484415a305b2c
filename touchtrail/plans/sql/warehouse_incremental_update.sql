-- An update leaves what a full refresh leaves.
SELECT * FROM {{warehouse_full_refresh}}
