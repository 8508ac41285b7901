from tracklore.plans.matching import nomination_coverage


def test_nomination_coverage_avoids_join_explosion_on_frequent_names(spark, shuffled):
    bands_df = spark.range(1000).selectExpr(
        "id", "'Band ' || id || ', Clan ' || id % 7 || ' & Sons' AS credit"
    )
    songs_df = bands_df.selectExpr(
        "id AS track_row",
        "'T' || id AS track_id",
        "credit AS artists",
        "'One' AS track_name",
        "'Album' AS album_name",
        "id % 100 AS popularity",
    )
    nominations_df = bands_df.selectExpr(
        "id AS award_row", "credit AS artist", "credit AS nominee"
    )
    rows, shuffle_bytes = shuffled(
        lambda: nomination_coverage(songs_df, nominations_df).collect()
    )
    assert sorted(rows) == [
        (award_row, "artist", 1000, "T99", False) for award_row in range(1000)
    ]
    assert shuffle_bytes < 3_000_000
