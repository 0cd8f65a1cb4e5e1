-- uses: sector_features
SELECT * EXCLUDE (data_source) FROM sector_features WHERE data_source = 'primary'
