-- The cleaned awards that are scored.
-- uses: cleaned
SELECT * FROM cleaned
