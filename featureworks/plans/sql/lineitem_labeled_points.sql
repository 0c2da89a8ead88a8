-- Extended price as label, quantity, discount and tax as features.
SELECT l_orderkey, l_linenumber, CAST(l_extendedprice AS DOUBLE) AS label,
       [CAST(l_quantity AS DOUBLE), CAST(l_discount AS DOUBLE), CAST(l_tax AS DOUBLE)] AS features
FROM lineitem WHERE l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL
