"""Small versions of every input table, populated with edge-case rows.

All names, records and API responses are synthetic, and many are intentionally malformed.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from citeloom.sources.schemas import FLIGHT_COLUMNS, PUBLICATION

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
TIME = pa.timestamp("us")

ADA = {"_id": "a1", "name": "Ada Lind", "org": "North Lab"}
BO = {"_id": "a2", "name": "Bo", "org": ""}
CY = {"_id": "a3", "name": "Roe, Cy", "org": "north lab"}
SAME_NAME_AUTHOR = {"_id": "a4", "name": "Ada Lind", "org": "South Lab"}
JOURNAL = {"issn": "12345678", "volume": "Vol. 12", "issue": "3-4"}


def day(day_of_month, **offset):
    return datetime(2024, 3, day_of_month) + timedelta(**offset)


def _publications():
    duplicated_publication = {
        "_id": "p1",
        "title": "Graph methods",
        "abstract": "We don’t rank Café graphs;\tit's 3D. Straße, naïve x graphs don'ts 'can't' author's\nused",
        "authors": [ADA, BO, None, ADA],
        "venue": {"_id": "v1", "raw": "WS@Conf", "type": 1},
        "fos": ["Graphs", None, "Graphs", ""],
        "keywords": ["rank", "Rank", "", None, "rank"],
        "references": ["p2", "p2", "p1", None, "unknown"],
        "n_citation": "10",
        "year": "2001",
        "lang": "en",
        **JOURNAL,
    }
    many_authors = [
        {"_id": f"c{n:02}", "name": f"Cam No{n}", "org": "Big Lab"} for n in range(70)
    ]
    return [
        duplicated_publication,
        duplicated_publication,
        duplicated_publication,
        {
            "_id": "p2",
            "title": "One ",
            "authors": [],
            "references": ["p3"],
            "n_citation": "n/a",
            "lang": "EN",
            **JOURNAL,
        },
        {
            "_id": "p3",
            "title": "One",
            "authors": [CY, BO],
            "references": ["p1"],
            "n_citation": "2",
            "year": "0",
        },
        {"_id": "p4"},
        {
            "_id": "p5",
            "title": "Cut answer",
            "authors": [{"org": "No Id"}],
            "issn": "1",
            "volume": "null",
            "n_citation": "7",
        },
        {
            "_id": "p6",
            "title": "",
            "authors": [ADA],
            "issn": "1234-567X",
            "fos": [None, "Late"],
            "lang": "en",
        },
        {
            "_id": "p7",
            "title": "图 论 𝒳 methods",
            "authors": [
                SAME_NAME_AUTHOR,
                {"_id": "a1", "name": "A. Lind"},
                {"_id": "", "name": ""},
                {"name": " Lead"},
            ],
            "venue": {"_id": "v1", "name_d": "Known"},
            "fos": [""],
            "keywords": ["rank"],
            "n_citation": "000000003",
            "year": "1999",
            "lang": "en",
            "issn": "007",
            "volume": "IV",
            "issue": " ",
        },
        {
            "_id": "p8",
            "title": "Big team",
            "authors": [*many_authors, ADA],
            "n_citation": "1,204",
            "year": "2001\n",
            "issn": "9",
        },
        {
            "_id": "p9",
            "title": "Graph methods",
            "authors": [None],
            "n_citation": "0",
            "issn": "12\n",
            "keywords": ["z"],
        },
        {
            "_id": "a2",
            "title": "An id of two kinds",
            "authors": [CY],
            "n_citation": "p1",
            "references": ["a2", "p1"],
        },
        {
            "_id": "10",
            "title": "7QX. unheard",
            "authors": [{"_id": "solo"}],
            "n_citation": "1234567890",
            "lang": "en",
        },
        {
            "_id": "p11",
            "title": "Never asked",
            "authors": [BO],
            "issn": "5",
            "n_citation": "0",
            "year": " -2.50 ",
        },
    ]


def _publication_feed():
    def to_json(publication_id, title, **fields):
        return json.dumps({"_id": publication_id, "title": title, **fields})

    lines = [
        (
            day(2),
            day(1),
            to_json(
                "p1",
                "Graphs again",
                authors=[BO, None],
                n_citation=4,
                lang="en",
                extra={"a": [1, 2.5]},
            ),
        ),
        (
            day(2),
            day(1),
            to_json(
                "p1",
                "Tie on time",
                authors=[BO, BO],
                n_citation="3",
                lang="en",
                keywords=["new", None],
            ),
        ),
        (
            day(2),
            None,
            to_json(
                "n1",
                "Ranked graphs",
                authors=[ADA, CY],
                n_citation=9,
                lang="en",
                fos=["", "Fresh"],
            ),
        ),
        (
            day(2),
            day(2),
            to_json(
                None, "No id", authors=[{"_id": "ghost"}], extra={"a": [], "b": True}
            ),
        ),
        (
            day(2),
            day(2),
            to_json(None, "No id", authors=[{"_id": "ghost"}], mixed={"below": 1}),
        ),
        (
            day(2),
            day(2),
            to_json(
                "n2",
                "Graph",
                lang="en",
                mixed=[{"below": 2}],
                big=2**63,
                venue={"type": 3},
            ),
        ),
        (day(3), day(2), '{"_id": "p2", "title": "cut'),
        (day(3), day(2), None),
        (day(3), day(2), ""),
        (day(3), day(2), "export failed"),
        (day(3), day(2), "null"),
        (day(3), day(2), '[{"_id": "p2"}]'),
        (day(3), day(2), '{"_id": "p2"}{"_id": "p3"}'),
        (day(3), day(2), '{"_id": "p2"}, {"_id": "p3"}'),
        (day(3), day(2), "{'_id': 'p2'}"),
        (day(4), day(2), to_json("p2", "Wrong shape", authors="Ada")),
        (day(4), day(2), to_json("p2", "Wrong shape", authors=["Ada"])),
        (day(4), day(2), to_json("p2", "Wrong shape", venue={"type": "1"})),
        (day(4), day(2), to_json("p2", "Wrong shape", venue=[])),
        (day(4), day(2), " {} "),
        (
            day(5),
            day(4, microseconds=7),
            to_json("p3", "Newer", authors=[], n_citation=50),
        ),
        (
            day(5),
            day(4, microseconds=3),
            to_json("p3", "Older", authors=[CY], keywords=["new"], n_citation=1),
        ),
        (
            day(6),
            day(3),
            to_json("n1", "Left English", authors=[ADA], n_citation="n/a", lang="de"),
        ),
        (
            day(6),
            day(1, hours=-5),
            to_json(
                "p1",
                "Late graphs",
                authors=[ADA, SAME_NAME_AUTHOR],
                n_citation=2,
                lang="en",
            ),
        ),
        (day(7), day(3), to_json("p7", None)),
        (day(4), day(6), to_json("p7", "Listed last, arrived earlier", lang="en")),
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, 1)]


def _dump_lines():
    first_dump = """[
{
    "_id" : "d1",
    "title" : "Keep (this) NumberInt(7) and \\"{that}\\" \\\\",
    "year" : NumberInt(2001), "n_citation" : NumberInt(-3), "lang" : "en",
    "authors" : [ { "name" : "Ada" }, null ], "references" : [],
    "venue" : {
        "type" : NumberInt(1)
    }
},
stray text
},
{
    "_id" : "never closed",
{
    "_id" : "d2", "title" : "cut
},
{ "_id" : "d3", "lang" : "en", "title" : "graph rank graph rank graph rank graph rank graph rank"

}, \t
{ "_id" : "d3", "lang" : "en", "title" : "graph rank graph rank graph rank graph rank graph rank"
}
{
    "_id" : "d4", "authors" : "not a list", "venue" : { "type" : "text" }
},
{
} trailing
]""".split("\n")
    second_dump = ["{", "}", "{", '    "_id" : "dump ends here"']
    first_rows = [(10 * i, "first.json", line) for i, line in enumerate(first_dump)]
    return first_rows + [
        (5 + 100_000 * i, "second.json", line) for i, line in enumerate(second_dump)
    ]


def make_search_response(*hits):
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<result><hits>{"".join(hits)}</hits></result>'


def hit(title, *venues, authors=()):
    authors_xml = "".join(f'<author pid="1">{name}</author>' for name in authors)
    details_xml = ("" if title is None else f"<title>{title}</title>") + "".join(
        f"<venue>{name}</venue>" for name in venues
    )
    return f'<hit score="1"><info><authors>{authors_xml}</authors>{details_xml}</info></hit>'


def _title_searches():
    multi_hit_response = make_search_response(
        hit("Graph methods", authors=["Ada Lind", "Bo", "Di &amp; Co", "Ada Lind"]),
        hit(None, "Untitled"),
        hit("Something unrelated", "Elsewhere", authors=["Zo&#235;  Two"]),
        hit("GRAPH <i>method</i>.", "First", "Second"),
        hit("Graph methods", "Closer"),
    )
    return [
        (
            1,
            "Graph methods",
            day(2),
            200,
            make_search_response(hit("Graph methods", "Same time")),
        ),
        (2, "Graph methods", day(2), 200, multi_hit_response),
        (
            3,
            "Graph methods",
            day(1),
            200,
            make_search_response(hit("Graph methods", "Older")),
        ),
        (
            4,
            "Graph methods",
            day(3),
            503,
            make_search_response(hit("Graph methods", "Failed")),
        ),
        (
            5,
            "Cut answer",
            day(1),
            200,
            make_search_response(hit("Cut answer", "Whole", authors=["Eve"])),
        ),
        (
            6,
            "Cut answer",
            day(2),
            200,
            make_search_response(hit("Cut answer", "Cut", authors=["Eve"]))[:-5],
        ),
        (
            7,
            "Big team",
            day(2),
            200,
            make_search_response(hit("Big team", "Junk")) + "junk",
        ),
        (8, "One ", day(2), 429, None),
        (9, "Unused", day(2), 200, None),
        (10, "Unused", day(2), 200, make_search_response()),
    ]


def _lookup_responses():
    def make_venue_response(total, *names):
        hits = {"hit": [{"info": {"venue": name} if name else {}} for name in names]}
        return json.dumps(
            {"result": {"hits": hits | ({"@total": total} if total else {})}}
        )

    responses = [
        ("venue", "First", day(1), 200, make_venue_response("1", "Outdated")),
        (
            "venue",
            "First",
            day(2),
            200,
            make_venue_response("2", "First Journal", "Other"),
        ),
        ("venue", "First", day(3), 500, None),
        ("venue", "Known", day(1), 200, make_venue_response("1", "Well Known")),
        ("venue", "Zero", day(1), 200, make_venue_response("0", "Ignored")),
        ("venue", "No total", day(1), 200, make_venue_response(None, "Ignored")),
        ("venue", "No name", day(1), 200, make_venue_response("2", None, "Second")),
        ("gender", "Ada", day(1), 200, '{"gender": "male"}'),
        ("gender", "Ada", day(1), 200, '{"gender": "female"}'),
        ("gender", "Bo", day(1), 200, '{"gender": "male"}'),
        ("gender", "Bo", day(2), 200, '{"gender": "male", "accuracy"'),
        ("gender", "Roe,", day(1), 200, '{"gender": "unknown"}'),
        ("gender", "", day(1), 200, '{"gender": "male"} and more'),
        ("gender", "Cam", day(1), 429, "Too many requests"),
        ("gender", "Cam", day(2), 429, None),
        ("title", "Never asked", day(1), 200, "{}"),
    ]
    return [
        (response_id, *response) for response_id, response in enumerate(responses, 1)
    ]


def _catalog_entries():
    return [
        (1, "Graph methods", None, ["No Venue", None]),
        (2, "Graph methods: II", "Near", ["Subtitle"]),
        (3, "GRAPH  METHODS.", "Exact", None),
        (4, "graph-methods", "Later", ["Ada", "Ada"]),
        (5, None, "Nothing", ["Nobody"]),
        (6, "", "Empty", ["Nobody"]),
        (7, "Cut answer?", "Asked", []),
        (8, "An id of tow kinds", "Typo", ["Cy"]),
        (9, "One.", "Short", []),
    ]


def vector(*leading_values):
    return [float(value) for value in leading_values] + [0.0] * (
        100 - len(leading_values)
    )


def _article_vectors():
    rng = random.Random(1)
    invalid = [
        vector(),
        vector(),
        vector(float("nan")),
        vector(1, float("inf")),
        [1.0, 2.0],
        [],
        [None, *vector(1)[1:]],
    ]
    clustered = [vector(*(rng.gauss(i % 3, 0.3) for _ in range(6))) for i in range(40)]
    vectors = [
        *invalid,
        vector(1, 2),
        vector(2, 4),
        vector(1, 2),
        vector(-1, -2),
        *[vector(0, 0, 5)] * 8,
        *clustered,
    ]
    articles = [
        (f"v{n:02}", f"Graphs and ranks {'café' * (n % 2)}", "", values)
        for n, values in enumerate(vectors)
    ]
    return [*articles, articles[0], articles[8], articles[8]]


def _flight_values():
    rng = random.Random(2)
    for _ in range(400):
        origin = rng.choice(["AAA", "BBB", "bbb", "CCC "])
        cancelled = rng.random() < (0.7 if origin == "AAA" else 0.05)
        label = (
            rng.choice(["1", "1.0"])
            if cancelled
            else rng.choice(["0", "0.0", None, "0.0", "n/a", "2.5", "0.0"])
        )
        cancellation_code = rng.choice(["A", "b", "A ", None]) if cancelled else None
        schedule = [
            f"{rng.choice([2009, 2010])}-01-05",
            rng.choice(["X", "Y", "x"]),
            origin,
            rng.choice("DEF"),
        ]
        yield [
            *schedule,
            "735",
            "900.0",
            rng.choice(["85", "85", "85", None]),
            "300",
            label,
            cancellation_code,
        ]


def _flight_lines():
    header = "FL_DATE,OP_CARRIER,FL_NUM,ORIGIN,DEST,CRS_DEP_TIME,CRS_ARR_TIME,REMARK,CANCELLED,CANCELLATION_CODE"
    header += ",CRS_ELAPSED_TIME,DISTANCE,Unnamed: 12"
    standard_csv = [
        header,
        '2009-01-01,X,1,"AAA",D,735,900,"late, said ""crew""",1.0,A,85,300,',
        "2009-01-01,X,1,AAA,D,735,900,,,,85,300,",
        "2009-01-01,X,1,AAA,D,735,900,,,,85,300,",
        "",
        header,
        "2009-01-02,Y,2,CCC ,E,735,900,,n/a,,85,300,,surplus,fields",
        "2009-01-03,Y,3,BBB,E,735",
        '2009-01-04,Y,4,"",E,735,900,,0,,85,300,',
        '2009-01-05, Z,5,"N,Y",E,735,900,,-2.7,"",85,300',
        "2009-01-06,Y,6,BBB,F,735,900,,1d,,85,300,",
    ]
    reordered_csv = [
        header.replace("CRS_ELAPSED_TIME,DISTANCE", "DISTANCE,CRS_ELAPSED_TIME"),
        standard_csv[1],
    ]
    file_lines = [("2009.csv", line) for line in standard_csv] + [
        ("2010.csv", line) for line in reordered_csv
    ]
    return [(3 * i, *line) for i, line in enumerate(file_lines)]


def _lexicon():
    forms_by_kind = {
        "letter": {"é": "e", "É": "E", "ß": "ss", "’": "'", "̈": "", "°": "deg"},
        "contraction": {
            "don't": "do not",
            "it's": "it is",
            "can't": "can not",
            "gonna": "going to",
        },
        "stop": dict.fromkeys(
            ["we", "do", "not", "it", "is", "and", "used", "author"], ""
        ),
        "lemma": {
            "graphs": "graph",
            "ranks": "rank",
            "ranked": "ranks",
            "authors": "author",
            "methods": "method",
        },
    }
    return [
        (form, kind, replacement)
        for kind, forms in forms_by_kind.items()
        for form, replacement in forms.items()
    ]


def _tables():
    query_texts = [
        "Graphs",
        "GRAPHS  graph",
        "café rank unheard",
        "we do not",
        "",
        "unheard",
        "method",
    ]
    word_vectors = {
        "graph": vector(1, 2),
        "rank": vector(0, 1, 1),
        "cafe": vector(0.25),
        "method": [1.0],
        "late": vector("nan"),
    }
    return {
        "publication_feed": (
            _publication_feed(),
            dict(line_id=LONG, arrived_at=TIME, changed_at=TIME, payload=TEXT),
        ),
        "dump_lines": (
            _dump_lines(),
            dict(line_id=LONG, dump_name=TEXT, line_text=TEXT),
        ),
        "title_searches": (
            _title_searches(),
            dict(
                search_id=LONG,
                query_title=TEXT,
                fetched_at=TIME,
                http_status=INT,
                body=TEXT,
            ),
        ),
        "lookup_responses": (
            _lookup_responses(),
            dict(
                response_id=LONG,
                kind=TEXT,
                query_text=TEXT,
                fetched_at=TIME,
                http_status=INT,
                body=TEXT,
            ),
        ),
        "catalog_entries": (
            _catalog_entries(),
            dict(entry_id=LONG, title=TEXT, venue=TEXT, authors=pa.list_(TEXT)),
        ),
        "article_vectors": (
            _article_vectors(),
            dict(_id=TEXT, title=TEXT, abstract=TEXT, features=pa.list_(pa.float64())),
        ),
        "flights": (
            [(flight_id, *values) for flight_id, values in enumerate(_flight_values())],
            dict(flight_id=LONG, **dict.fromkeys(FLIGHT_COLUMNS, TEXT)),
        ),
        "flight_lines": (
            _flight_lines(),
            dict(line_id=LONG, file_name=TEXT, line_text=TEXT),
        ),
        "lexicon": (_lexicon(), dict(form=TEXT, kind=TEXT, replacement=TEXT)),
        "word_vectors": (
            list(word_vectors.items()),
            dict(word=TEXT, weights=pa.list_(pa.float32())),
        ),
        "search_requests": (
            [
                (request_id, text, 100 if request_id == 2 else 5)
                for request_id, text in enumerate(query_texts)
            ],
            dict(request_id=LONG, query_text=TEXT, top_n=INT),
        ),
    }


def write(output_dir, empty=False):
    """Write all tables to ``output_dir`` as Parquet and return its path. If ``empty``, the tables have no rows."""
    tables = {
        "publications": pa.Table.from_pylist(
            _publications(), to_arrow_schema(PUBLICATION)
        )
    }
    for name, (rows, columns) in _tables().items():
        tables[name] = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in reversed(rows)], pa.schema(columns)
        )
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)
