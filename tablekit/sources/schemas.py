"""Declared schemas of the raw inputs, as Spark DDL strings.

Every job reads its inputs with one of these, so a renamed or retyped column
fails at the scan instead of producing wrong results further down.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw inputs of the domain jobs, with column order as they land.
RAW_SCHEMAS: dict[str, str] = {
    "play_log": (
        "artist string, auth string, firstName string, gender string, itemInSession int, "
        "lastName string, length double, level string, location string, method string, page string, "
        "registration double, sessionId bigint, song string, status int, ts bigint, userAgent string, "
        "userId bigint"
    ),
    "song_catalog": (
        "song_id string, num_songs int, artist_id string, artist_latitude double, "
        "artist_longitude double, artist_location string, artist_name string, title string, "
        "duration double, year int"
    ),
    "offers": (
        "id string, offer_type string, difficulty int, reward int, duration int, channels array<string>"
    ),
    "profiles": "id string, age int, became_member_on int, gender string, income double",
    "offer_events": "event string, person string, time int, value string",
    "messages": "id bigint, message string, original string, genre string",
    "message_categories": "id bigint, categories string",
    "exposures": (
        "user_id bigint, timestamp timestamp_ntz, `group` string, landing_page string, converted int"
    ),
    "user_countries": "user_id bigint, country string",
    "article_reads": "row_id bigint, article_id double, title string, email string",
    "listings": (
        "listing_id bigint, source string, build_year int, energy_label string, area double, "
        "listed_on date, postcode string, home_type string, days_listed int, withdrawn int, "
        "rent double, apartment_type string, signed_on date, upkeep_inside string, "
        "upkeep_outside string, municipality string, rent_period string"
    ),
    "movies": (
        "movie_id bigint, original_title string, cast string, genres string, keywords string, "
        "production_companies string, budget bigint, revenue bigint, runtime int, "
        "popularity double, vote_average double, release_year int"
    ),
    "post_archive": (
        "post_id bigint, reply_to_id bigint, posted_at string, source string, text string, repost_of_id bigint, "
        "rating_numerator int, rating_denominator int, name string, fluffy string, sleepy string, tiny string, grumpy string"
    ),
    "post_details": (
        "id bigint, created_at string, display_text_range array<int>, "
        "entities struct<hashtags: array<struct<text: string, start: int>>, urls: array<string>>, "
        "user struct<name: string, followers: bigint>, repost_count bigint, favorite_count bigint, geo string, "
        "image_url string, img_num int, p1 string, p1_conf double, p1_pet boolean, p2 string, p2_conf double, p2_pet boolean, "
        "p3 string, p3_conf double, p3_pet boolean, corrected boolean, corrected_numerator double, corrected_denominator double"
    ),
    "yearly_indicators": "row_id bigint, area_id bigint, area string, indicator string, " + ", ".join(
        f"y{year} double" for year in range(1990, 2016)),
    "turnstile_rows": "booth string, unit string, device string, " + ", ".join(
        f"date_{n} string, time_{n} string, event_{n} string, entries_{n} bigint, exits_{n} bigint" for n in range(1, 8)),
    # General-purpose tables some jobs draw on.
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}

# The twelve inputs whose arrival the ingest report records.
PROJECT_TABLES = (
    "play_log", "song_catalog", "offers", "profiles", "offer_events", "messages",
    "message_categories", "exposures", "user_countries", "article_reads", "listings", "movies",
)


def schema_of(name: str) -> StructType:
    """The declared StructType of a raw table."""
    return StructType.fromDDL(RAW_SCHEMAS[name])
