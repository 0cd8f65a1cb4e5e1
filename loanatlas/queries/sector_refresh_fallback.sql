-- uses: sector_features
SELECT * FROM sector_features WHERE data_source = 'csv'
