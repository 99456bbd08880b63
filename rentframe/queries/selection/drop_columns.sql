-- uses: raw_ads
SELECT * EXCLUDE (
    tipopropiedad, sitioorigen, pistajogging, lobby, localescomerciales, sistcontraincendios, areaparrillas,
    areacine
)
FROM raw_ads
