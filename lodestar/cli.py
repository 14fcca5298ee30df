"""Command line: run an end-to-end job over raw input files.

    python -m lodestar <job> [--master URL] [job options]

Each job reads its raw text inputs, computes on Spark and writes its output
folder(s) as tab-separated text; ``--replace`` replaces folders that exist.  ``python -m lodestar <job> --help`` lists
the inputs and parameters with their defaults.
"""

from __future__ import annotations

import argparse
import sys

from lodestar.session import build_session


def _jobs():
    from lodestar.plans import access, access_load, artists, crawl, flights, models, ngrams, posts, searches, songs, web_sessions
    return {
        "airline_delay_report": (flights.run_airline_delay_report, [("input_path", "flights CSV with header")],
                                 {"k": 20, "penalty": 300.0, "arrival_key": "origin"}),
        "keyword_rate_by_state": (posts.run_keyword_rate_by_state, [("input_path", "posts JSON lines")],
                                  {"keywords": posts.DEFAULT_KEYWORDS, "match": "token"}),
        "trending_topics": (crawl.run_trending_topics, [("input_paths", "gzipped web-archive files or folder")],
                            {"min_paragraph_words": 10, "min_word_length": 5, "k": 25}),
        "searches_by_age": (searches.run_searches_by_age, [("searches_path", "search log TSV"),
                                                           ("users_path", "user ages TSV")], {}),
        "ngram_word_frequencies": (ngrams.run_ngram_word_frequencies, [("input_path", "word/year/count TSV")],
                                   {"start_year": 2004, "end_year": 9999}),
        "daily_top_uris": (access.run_daily_top_uris, [("input_path", "access-log text")],
                           {"ordering": "num_requests", "k": 10, "offset": "shifted"}),
        "access_log_load": (access_load.run_access_log_load, [("input_path", "access-log text")], {}),
        "last_web_action": (web_sessions.run_last_web_action,
                            [("server_log_path", "application-log archive lines"),
                             ("client_events_path", "client events JSON lines"),
                             ("id_translation_path", "email,id CSV without header")],
                            {"tag": web_sessions.REQUEST_TAG, "gap_minutes": 30}),
        "hottest_song_by_decade": (songs.run_hottest_song_by_decade, [("input_path", "54-column song TSV")], {}),
        "top_density_songs": (songs.run_top_density_songs, [("input_path", "54-column song TSV")], {"k": 50}),
        "sentiment_word_associations": (posts.run_sentiment_word_associations, [("input_path", "posts JSON lines")],
                                        {"min_length": 5, "min_frequency": 1.25e-6, "k": 100,
                                         "positive": posts.DEFAULT_LISTS.positive, "negative": posts.DEFAULT_LISTS.negative,
                                         "intensifiers": posts.DEFAULT_LISTS.intensifiers,
                                         "negations": posts.DEFAULT_LISTS.negations,
                                         "intensify": "additive", "negation": "flip"}),
        "similar_artists": (artists.run_similar_artists, [("input_path", "54-column song TSV")], {"k": 10}),
        "flight_delay_model": (models.run_flight_delay_model, [("input_path", "flights CSV with header")], {"prior_flights": 20.0}),
        "song_hotness_model": (models.run_song_hotness_model, [("input_path", "54-column song TSV")], {}),
        "song_clusters": (models.run_song_clusters, [("input_path", "54-column song TSV")], {"k": 8}),
        "search_refinements": (searches.run_search_refinements, [("input_path", "search log TSV")],
                               {"k": 10, "gap_minutes": 30}),
        "web_conversion_funnel": (web_sessions.run_web_conversion_funnel, [("input_path", "client events JSON lines")],
                                  {"steps": web_sessions.FUNNEL, "window_days": 7}),
        "web_retention": (web_sessions.run_web_retention, [("input_path", "client events JSON lines")], {}),
        "web_identities": (web_sessions.run_web_identities,
                           [("server_log_path", "application-log archive lines"),
                            ("client_events_path", "client events JSON lines"),
                            ("id_translation_path", "email,id CSV without header")], {"tag": web_sessions.REQUEST_TAG}),
        "search_spellings": (searches.run_search_spellings, [("input_path", "search log TSV")], {"ratio": 10.0}),
        "page_keywords": (crawl.run_page_keywords, [("input_paths", "gzipped web-archive files or folder")],
                          {"k": 10, "min_paragraph_words": 10, "min_word_length": 5}),
    }


# One line per job for the command's help.
SUMMARIES = {
    "airline_delay_report": "worst departure and arrival airports, and carriers ranked by arrival delay after airport effects",
    "keyword_rate_by_state": "share of geotagged US city posts mentioning a keyword, per state",
    "trending_topics": "fastest-rising paragraph words per month of article date, from web-archive files",
    "searches_by_age": "searches and average query word length per ten-year age bucket",
    "ngram_word_frequencies": "case-folded word frequencies over a year range, with dictionary totals",
    "daily_top_uris": "daily requests and bytes of non-image pages, with each day's top pages",
    "access_log_load": "typed table of requests by UTC date, and the lines that can't be loaded",
    "last_web_action": "each person's last client event in sessions that overlap a server session",
    "hottest_song_by_decade": "the song with the highest hotness in each decade",
    "top_density_songs": "songs with the most analysed segments per second",
    "sentiment_word_associations": "words over-represented in positive and in negative posts",
    "similar_artists": "for each artist the artists most alike in the terms that describe them",
    "flight_delay_model": "expected arrival delay of each carrier, route and month",
    "song_hotness_model": "expected hotness of every song, from its artist and sound",
    "song_clusters": "groups of songs that sound alike",
    "search_refinements": "what users search for next in the same session, per query",
    "web_conversion_funnel": "people who get from a first page view to each later step, by day of entry",
    "web_retention": "people who come back so many days after their first visit, by day of entry",
    "web_identities": "emails and server user ids that belong to the same person",
    "search_spellings": "for each search term the far more popular term a typing error away",
    "page_keywords": "the words that best set each crawled page apart from the others",
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lodestar", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None, help="Spark master URL (default: from spark-submit)")
    sub = p.add_subparsers(dest="job", required=True)
    for name, (fn, inputs, params) in _jobs().items():
        sp = sub.add_parser(name, help=SUMMARIES[name], description=(fn.__doc__ or "").strip())
        for arg, help_text in inputs:
            # With one kind of input, all paths before the last are inputs.
            sp.add_argument(arg, help=help_text, **({"nargs": "+"} if len(inputs) == 1 else {}))
        sp.add_argument("output_path", help="output folder")
        sp.add_argument("--replace", action="store_true", help="replace output folders that exist")
        for key, default in params.items():
            if isinstance(default, (tuple, list)):
                sp.add_argument(f"--{key.replace('_', '-')}", dest=key, nargs="+", default=default,
                                help=f"default {' '.join(default)}")
                continue
            sp.add_argument(f"--{key.replace('_', '-')}", dest=key, type=type(default), default=default,
                            help=f"default {default!r}")
    return p


def main(argv: list[str] | None = None) -> int:
    args = vars(parser().parse_args(argv))
    job, master = args.pop("job"), args.pop("master")
    fn = _jobs()[job][0]
    spark = build_session(f"lodestar-{job}", master=master)
    fn(spark, **args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
