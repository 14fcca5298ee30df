"""Declared schemas of the raw inputs, as Spark DDL strings in file order."""

FLIGHTS = (
    "year int, month int, unique_carrier string, origin_airport_id string, "
    "dest_airport_id string, dep_delay int, dep_delay_new int, arr_delay int, "
    "arr_delay_new int, cancelled int"
)

# The 18 post fields, in the order the post JSON schema declares them.
POSTS = (
    "coordinates map<string,string>, created_at string, "
    "current_user_retweet map<string,string>, entities map<string,string>, "
    "favorited string, id_str string, in_reply_to_screen_name string, "
    "in_reply_to_status_id_str string, place map<string,string>, "
    "possibly_sensitive string, retweet_count int, source string, text string, "
    "truncated string, user map<string,string>, withheld_copyright string, "
    "withheld_in_countries array<string>, withheld_scope string"
)

POST_TEXT = "text string"

SEARCHES = "user_id string, timestamp string, query string"
SEARCH_USERS = "user_id string, age int"
NGRAMS = "word string, year int, occurrences int"

ACCESS_LOG_RECORD = (
    "addr string, logname string, user string, time string, method string, "
    "uri string, proto string, status int, bytes int"
)

CLIENT_EVENTS = "_p string, _t bigint, _n string, referrer string, url string"
ID_TRANSLATION = "email string, id string"

WEB_ARCHIVE_RECORD = (
    "date string, length bigint, type string, status_code int, "
    "ip_address string, url string, html string"
)

# Leading fields of an application-log archive line; the message follows them.
APP_LOG_FIELDS = ("id", "generated_at", "received_at", "source_id", "source_name",
                  "source_ip", "facility", "severity", "program")

# The request payload fields the session jobs read (the payload holds 22 string
# fields; JSON parsing ignores the ones not declared here).
REQUEST_PAYLOAD = "user_id string, timestamp string, controller string, action string"

# The 54 song fields in file order; all text except the typed ones.
SONGS = (
    "track_id string, analysis_sample_rate string, artist_7digitalid string, "
    "artist_familiarity string, artist_hotness double, artist_id string, "
    "artist_latitude string, artist_location string, artist_longitude string, "
    "artist_mbid string, artist_mbtags string, artist_mbtags_count string, "
    "artist_name string, artist_playmeid string, artist_terms string, "
    "artist_terms_freq string, artist_terms_weight string, audio_md5 string, "
    "bars_confidence string, bars_start string, beats_confidence string, "
    "beats_start string, danceability double, duration float, "
    "end_of_fade_in string, energy string, key string, key_confidence string, "
    "loudness string, mode string, mode_confidence string, release string, "
    "release_7digitalid string, sections_confidence string, sections_start string, "
    "segments_confidence string, segments_loudness_max string, "
    "segments_loudness_max_time string, segments_loudness_max_start string, "
    "segments_pitches string, segments_start string, segments_timbre string, "
    "similar_artists string, song_hotness double, song_id string, "
    "start_of_fade_out string, tatums_confidence string, tatums_start string, "
    "tempo double, time_signature string, time_signature_confidence string, "
    "title string, track_7digitalid string, year int"
)
