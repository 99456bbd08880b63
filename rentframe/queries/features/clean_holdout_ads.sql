-- uses: cleaned(raw_holdout)
-- The clean holdout set in the layout of the clean development set.
SELECT * FROM cleaned(raw_holdout)
