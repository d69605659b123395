-- uses: load_extractions
SELECT * FROM load_extractions
