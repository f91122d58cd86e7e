-- uses: stores_by_analysis
SELECT * EXCLUDE (analysis) FROM stores_by_analysis WHERE analysis = 'current'
