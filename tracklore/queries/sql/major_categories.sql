SELECT * FROM (VALUES
    (1, 'Record Of The Year'), (2, 'Album Of The Year'), (3, 'Song Of The Year'), (4, 'Best New Artist')
) AS major(place, category)
