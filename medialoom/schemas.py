"""Declared schemas of the JSON documents in the response log.

Fields whose JSON type varies (numbers sometimes quoted) are read as strings
and cast afterwards; from_json turns a quoted number read as a number into NULL.
Only the fields the jobs use are declared, so parsing stays narrow.
"""

ARTWORK = (
    "struct<deviationid:string, printid:string, published_time:string, url:string,"
    " title:string, category:string, category_path:string,"
    " author:struct<userid:string, username:string, type:string>,"
    " allows_comments:boolean, is_mature:boolean, is_downloadable:boolean,"
    " daily_deviation:struct<time:string>>"
)

LISTING = f"struct<has_more:boolean, estimated_total:string, results:array<{ARTWORK}>>"

# Listing with each result kept as its JSON text, for record-level comparisons.
LISTING_TEXT = "struct<results:array<string>>"

STATS = (
    "struct<views:bigint, views_today:bigint, favourites:bigint, comments:bigint,"
    " downloads:bigint, downloads_today:bigint>"
)

METADATA_ELEMENT = (
    "struct<deviationid:string, title:string, description:string, license:string,"
    f" tags:array<struct<tag_name:string>>, stats:{STATS}>"
)

METADATA = f"struct<metadata:array<{METADATA_ELEMENT}>>"

MOVIE = (
    "struct<data:struct<id:bigint, runtime:bigint, url:string,"
    " translations:array<struct<name:string, language:string, is_primary:boolean>>,"
    " release_dates:array<struct<date:string>>, remoteids:array<struct<id:string>>,"
    " genres:array<struct<name:string>>, artworks:array<struct<artwork_type:string>>,"
    " people:struct<actors:array<string>, directors:array<string>, writers:array<string>,"
    " producers:array<string>>>>"
)

SERIES_FIELDS = (
    "id:bigint, seriesId:string, seriesName:string, aliases:array<string>, season:string,"
    " status:string, firstAired:string, network:string, networkId:string, runtime:string,"
    " language:string, genre:array<string>, lastUpdated:bigint, airsDayOfWeek:string,"
    " airsTime:string, rating:string, imdbId:string, added:string, siteRating:double,"
    " siteRatingCount:bigint, slug:string"
)

SERIES = f"struct<data:struct<{SERIES_FIELDS}>>"

IMAGES = "struct<data:map<string,bigint>>"

EPISODES = "struct<links:struct<last:bigint>, data:array<string>>"

# Integers may be quoted, so all fields are read as text.
EPISODE = (
    "struct<id:string, airedSeason:string, airedEpisodeNumber:string, episodeName:string,"
    " firstAired:string, overview:string>"
)

DUMP_MANIFEST = (
    "struct<jobs:map<string, struct<status:string,"
    " files:map<string, struct<size:bigint, url:string>>>>>"
)
