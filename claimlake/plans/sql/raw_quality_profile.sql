SELECT * FROM batch_profiles
