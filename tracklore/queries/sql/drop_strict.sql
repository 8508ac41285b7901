SELECT * EXCLUDE (published_at, updated_at, img) FROM awards_raw
