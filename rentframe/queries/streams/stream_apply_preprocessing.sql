-- uses: apply_preprocessing
SELECT * FROM apply_preprocessing
