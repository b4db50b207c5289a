SELECT o_orderkey, strftime(o_orderdate, '%Y-%m-%d') AS order_date, o_orderstatus, o_custkey,
    c_mktsegment, l_linenumber, l_partkey, p_name, p_brand, l_quantity, l_extendedprice
FROM (SELECT DISTINCT * FROM lineitem)
JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN part ON p_partkey = l_partkey
