-- uses: priced_ads
WITH labelled AS (
    SELECT city, neighborhood, price, if(aireac, 'aireac', '') AS a, if(amoblado, 'amoblado', '') AS b,
           if(gimnasio, 'gimnasio', '') AS c, if(pileta, 'pileta', '') AS d, if(seguridad, 'seguridad', '') AS e
    FROM priced_ads
    WHERE city IS NOT NULL AND neighborhood IS NOT NULL
), subsets AS (
    SELECT city, neighborhood, [a, b, c, d, e] AS labels, concat_ws('+', a, b, c, d, e) AS joined,
           count(*) AS n, median(price) AS median_price
    FROM labelled
    GROUP BY city, neighborhood, CUBE (a, b, c, d, e)
)
SELECT city, neighborhood, if(joined = '', 'any', joined) AS bundle, n, median_price,
       100 * (median_price / max(median_price) FILTER (joined = '') OVER (PARTITION BY city, neighborhood) - 1)
           AS uplift_pct
FROM subsets
WHERE NOT list_contains(labels, '')
