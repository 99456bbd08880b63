-- uses: clean_csv_rows
-- The clean ads of the export, logged and capped. Standardising changes no correlation, so it is left out.
WITH logged AS (
    SELECT * REPLACE (
        CASE WHEN stotalm2 > -1 THEN ln(1 + stotalm2) END AS stotalm2,
        CASE WHEN sconstrm2 > -1 THEN ln(1 + sconstrm2) END AS sconstrm2,
        ln(1 + antiguedad) AS antiguedad,
        CASE WHEN precio_pesos_constantes > -1 THEN ln(1 + precio_pesos_constantes) END AS precio_pesos_constantes
    )
    FROM clean_csv_rows
), bounded AS (
    SELECT *, quantile_cont(stotalm2, [0.01, 0.99]) OVER () AS total,
           quantile_cont(sconstrm2, [0.01, 0.99]) OVER () AS built
    FROM logged
)
SELECT * REPLACE (
    CASE WHEN stotalm2 < total[1] THEN total[1] WHEN stotalm2 > total[2] THEN total[2] ELSE stotalm2 END AS stotalm2,
    CASE WHEN sconstrm2 < built[1] THEN built[1] WHEN sconstrm2 > built[2] THEN built[2] ELSE sconstrm2 END AS sconstrm2
)
FROM bounded
