"""Run one text query on a data folder: ``python -m tunemill.llm NAME --data IN --out OUT``."""

import argparse

from tunemill.llm import queries
from tunemill.session import command_session
from tunemill.sources.stored import StoredTable

_QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.personal_data,
        queries.sentence_piece_ids,
        queries.license_notices,
        queries.near_copies,
        queries.exact_copies,
        queries.archived_pages,
        queries.text_languages,
        queries.packed_sequences,
        queries.texts_without_boilerplate,
    )
}


def main(argv: list[str] | None = None) -> None:
    """Run the named query and write its result to the output folder."""
    parser = argparse.ArgumentParser("tunemill.llm", description=__doc__)
    parser.add_argument("name", choices=_QUERIES)
    parser.add_argument("--data", required=True, metavar="FOLDER")
    parser.add_argument("--out", required=True, metavar="FOLDER")
    args = parser.parse_args(argv)
    spark = command_session()
    StoredTable(spark, args.out).replace(_QUERIES[args.name](spark, args.data))


if __name__ == "__main__":
    main()
