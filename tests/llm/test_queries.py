"""The ready-made corpus jobs on the generated tables, and the pipeline on a corpus with planted cases."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from keyfold.llm import queries, queries_sql
from keyfold.runtime import materialize, create_local_df
from tests.llm import brute_force
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_dicts,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_sharding import shard_sizes


@pytest.fixture(scope="module")
def folder(generated_tables):
    return str(generated_tables)


@pytest.fixture(scope="module")
def texts(folder):
    return {row["doc_id"]: row["text"] for row in table(folder, "documents")}


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.nearest_embeddings, queries_sql.HIGHEST_INNER_PRODUCTS),
    ],
    ids=["benchmark_overlap", "nearest_embeddings"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings"):
            conn.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        expected = conn.sql(sql).to_arrow_table().to_pylist()
    assert sorted(collect_dicts(query(spark, folder)), key=repr) == sorted(
        expected, key=repr
    )


def test_predicts_held_out_labels(spark, folder):
    scored = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_scores(spark, folder))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scored.items()
    )
    labelled = [
        (scored[row["doc_id"]], row["quality"]) for row in table(folder, "labels")
    ]
    is_correct = [
        row["predicted"] == label
        for row, label in labelled
        if row["held_out"] and label is not None
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_replaces_pii_and_leaves_clean_documents_unchanged(spark, folder, texts):
    pii_pattern = re.compile(
        r"\w[\w.]*@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    for doc_id, text in collect_by_id(
        queries.surrogate_texts(spark, folder), "text"
    ).items():
        originals = pii_pattern.findall(texts[doc_id] or "")
        assert not any(original in text for original in originals) and (
            text == texts[doc_id]
        ) == (not originals)


def test_page_texts_extracts_article_blocks(spark, folder):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p|br|b)>",
            "".join(re.findall("(?s)<article>(.*)</article>", page or "")),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        row["page_id"]: extract_article(row["html"]) for row in table(folder, "pages")
    }
    assert (
        collect_by_id(queries.page_texts(spark, folder), "text", "page_id") == expected
    )


def test_tagger_finds_assigned_secrets_with_few_false_positives(spark, folder, texts):
    assigned, tagged = set(), set()
    for row in collect_dicts(queries.secret_findings(spark, folder)):
        base_spans = brute_force.find_base_secrets(
            texts[row["doc_id"]], whole_matches=True
        )
        assert (
            row["base_sha256"]
            == sha256(
                ",".join("%s:%d:%d" % span for span in base_spans).encode()
            ).hexdigest()
        )
        assert +Counter(
            {kind: row[f"n_{kind}"] for kind in ("assign", "access", "hex")}
        ) == Counter(s[0] for s in base_spans)
        assert re.findall(r"(?:assign|access|hex):[\d:]+", row["spans"]) == [
            "%s:%d:%d" % span for span in base_spans
        ]
        value_spans = brute_force.find_base_secrets(texts[row["doc_id"]])
        assigned |= {
            (row["doc_id"], f"{start}:{end}")
            for kind, start, end in value_spans
            if kind == "assign"
        }
        tagged |= {
            (row["doc_id"], span)
            for span in re.findall(r"tagged:([\d:]+)", row["spans"])
        }
    assert len(assigned & tagged) >= 0.95 * len(assigned)
    assert not [
        finding for finding in tagged if "token" not in texts[finding[0]].lower()
    ]


def test_assignment_span_starts_at_name_and_is_validated_by_value(spark, tmp_path):
    # All credentials here are fake test data.
    cases = {
        f'é😀 token = "{"0a" * 12}"': "assign:3:36,hex:12:36",
        f"my_ApiKey':AKIA{'Q7' * 8}": "assign:3:31,access:11:31",
        "password=short secret=token=abcdef": "assign:15:34",
        "password = 'short'": "",
        None: "",
    }
    make_documents_df(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_dicts(
        queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id")
    )
    for row, expected in zip(actual, cases.values(), strict=True):
        assert (
            ",".join(
                span
                for span in row["spans"].split(",")
                if not span.startswith("tagged")
            )
            == expected
        )
        assert row["base_sha256"] == sha256(expected.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == expected.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_repeated_passages_match_brute_force(spark, folder, texts):
    expected = [
        (
            n,
            len((texts[n] or "").encode()),
            sum(b - a for a, b in spans),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for n, spans, remaining in brute_force.without_repeats(texts.items(), 50)
    ]
    assert sorted(
        tuple(row.values())
        for row in collect_dicts(queries.repeated_passages(spark, folder))
    ) == sorted(expected)


def test_near_duplicates_match_brute_force(spark, folder, texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", component)
        for n, component in brute_force.connected_components(fingerprints).items()
    ]
    assert sorted(
        tuple(row.values())
        for row in collect_dicts(queries.near_duplicates(spark, folder))
    ) == sorted(expected)


def test_sixteen_shards_are_balanced_by_byte_size(spark, folder, texts):
    manifest = collect_dicts(queries.shard_manifest(spark, folder))
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes")
        for doc_id, data in sorted(encoded.items())
    ]
    assert sorted(tuple(row.values())[:4] for row in manifest) == expected
    sizes = shard_sizes(manifest)
    assert all(
        abs(sizes[shard] - sizes.total() / 16) <= max(map(len, encoded.values()))
        for shard in range(16)
    )


def test_source_mix_meets_every_source_target(spark, folder):
    source_by_id = {row["doc_id"]: row["source"] for row in table(folder, "documents")}
    plan = collect_dicts(queries.source_mix(spark, folder))
    sizes = Counter()
    sampled_sizes = Counter()
    for row in plan:
        sizes[source_by_id[row["doc_id"]]] += row["size"]
        sampled_sizes[source_by_id[row["doc_id"]]] += row["taken"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.source_targets(
        sizes, {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    )
    assert {
        source_by_id[row["doc_id"]]: row["target"] for row in plan
    } == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - targets[source])
        <= max(row["size"] for row in plan) / 2
        for source in sizes
    )


def test_source_mix_steps_match_pipeline_training_order(spark, tmp_path):
    docs = make_documents_df(
        spark,
        [generate_text(n, n % 23) for n in range(120)],
        None,
        ["fades", "grows", "stays"] * 40,
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    mix = collect_dicts(queries.source_mix(spark, str(tmp_path)))
    steps = {
        row["doc_id"]: {row["first_step"], row["last_step"]} - {None} for row in mix
    }
    assert len(mix) == 120 and all(
        row["taken"] == row["size"] * len(steps[row["doc_id"]]) for row in mix
    )
    training_order = [
        row["doc_id"]
        for row in collect_dicts(
            corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
        )
    ]
    assert sorted((step, doc_id) for doc_id in steps for step in steps[doc_id]) == list(
        enumerate(training_order)
    )


def write_corpus(spark, folder, docs, labels, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_local_df(spark, items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_pipeline_stage_transforms_previous_stage_output(spark, tmp_path):
    # Synthetic corpus: 100 clean and 20 noisy documents, a duplicate, a near-duplicate, a leaked question and edge cases.
    question = generate_text("question", 30)
    clean = [generate_text(n, 3000 if n < 2 else 50 + n) for n in range(100)]
    noisy = [generate_text(-n, 80).upper().replace(" ", "!! ") for n in range(20)]
    texts = [
        *clean,
        *noisy,
        clean[0],
        clean[1] + " more",
        f"{generate_text('leak', 90)} {question}",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(
        make_documents_df(
            spark, texts, None, [("a", "b", None)[n % 3] for n in range(len(texts))]
        )
    )
    labels = [(n, int(n < 100)) for n in range(0, 120, 2)]
    write_corpus(
        spark, tmp_path, docs.union(docs.filter("doc_id = 7")), labels, [(1, question)]
    )

    df = queries.load(spark, str(tmp_path), "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == docs.columns
        df = materialize(stage(spark, df, str(tmp_path)))
        results.append(
            collect_dicts(df.select("*", "_metadata.file_name", "_metadata.row_index"))
        )
    filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(r["doc_id"] for r in rows if r["doc_id"] < 123) for rows in results
    )
    assert filtered == Counter([*range(100), 7, 120, 121, 122])
    assert deduplicated == Counter([*range(100), 122]) and decontaminated == Counter(
        range(100)
    )
    assert (
        set(mixed) <= set(decontaminated)
        and set(mixed.values()) == {1, 2}
        and sharded == mixed
    )

    training_order = [
        row["doc_id"]
        for row in sorted(
            results[3], key=lambda row: (row["file_name"], row["row_index"])
        )
    ]
    for shard in range(16):
        remaining_ids = iter(training_order)
        slots = sorted(
            (row["slot"], row["doc_id"]) for row in results[4] if row["shard"] == shard
        )
        assert all(doc_id in remaining_ids for _, doc_id in slots)


def test_slots_preserve_file_order_when_part_numbers_exceed_zero_padding(
    spark, tmp_path
):
    for doc_id in (99_999, 100_000):
        row = {
            "doc_id": doc_id,
            "text": "same",
            "lang": "en",
            "source": "web",
            "n_chars": 4,
        }
        longest_row = row | {"doc_id": -doc_id, "text": generate_text(doc_id, 50)}
        pq.write_table(
            pa.Table.from_pylist([row, longest_row]),
            tmp_path / f"part-{doc_id:05}-c000.parquet",
        )
    slots = collect_by_id(
        corpus_pipeline.shard(spark, spark.read.parquet(str(tmp_path)), str(tmp_path)),
        "slot",
    )
    assert slots[99_999] < slots[100_000]


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    write_corpus(spark, tmp_path, make_documents_df(spark, []), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
