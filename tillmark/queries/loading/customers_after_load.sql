-- uses: profiles_by_analysis
SELECT * EXCLUDE (analysis) FROM profiles_by_analysis WHERE analysis = 'next'
