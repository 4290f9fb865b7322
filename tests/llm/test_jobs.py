import hashlib
import re
from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

import corpus_pipeline
from foldspar.llm import jobs
from foldspar.llm.language import LanguageIdentifier
from foldspar.llm.subwords import hash_subwords
from foldspar.sources.tables import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    brute_force_components,
    prose,
    terms_of,
    split_words,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    JobResults,
    assert_same_table,
    losing_shuffle_output,
    read_frame,
    run_reference_sql,
    settings,
)

LONG_TEXT = prose(0, 60_000)

# Fake credentials for testing, including near misses.
TEXT_WITH_SECRETS = f"😀 Token = '{'ab12' * 7}' passwd:short API_KEY=AKIA{'X7' * 8}, AKIA123 {'f' * 23} CC-BY, cc by MIT License"

JOBS_BY_SQL_NAME = {
    "quality_counts": jobs.quality_report,
    "license_names": jobs.license_report,
    "mix_targets": jobs.source_mix,
    "exact_duplicates": jobs.exact_duplicates,
    "importance_sample": jobs.importance_sample,
    "repeated_lines": jobs.repeated_lines,
    "benchmark_matches": jobs.benchmark_matches,
}


def run_all_jobs(spark, data_dir, **tables: pa.Table) -> JobResults:
    for table_name, table in tables.items():
        for name in CONFLICTING_COLUMNS:
            table = table.append_column(name, pa.repeat("mine", table.num_rows))
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return JobResults(spark, [corpus_pipeline.run, *jobs.JOBS], str(data_dir))


@pytest.fixture(scope="module")
def results(spark, small_dir, tmp_path_factory) -> JobResults:
    table = pq.read_table(f"{small_dir}/documents.parquet")
    edge_cases = [
        {"doc_id": -1 - i, "text": text}
        for i, text in enumerate([*EDGE_CASE_TEXTS * 2, LONG_TEXT, TEXT_WITH_SECRETS])
    ]
    table = pa.concat_tables([table, pa.Table.from_pylist(edge_cases, table.schema)])
    benchmark = pq.read_table(f"{small_dir}/benchmark.parquet")
    edge_cases = [
        {"item_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    benchmark = pa.concat_tables(
        [benchmark, pa.Table.from_pylist(edge_cases, benchmark.schema)]
    )
    return run_all_jobs(
        spark, tmp_path_factory.mktemp("corpus"), documents=table, benchmark=benchmark
    )


@pytest.fixture(scope="module")
def docs(results):
    return (
        read_frame(results.data_dir, "documents")
        .set_index("doc_id")
        .sort_index()
        .fillna({"text": ""})
    )


@pytest.mark.parametrize(
    "job", [job for job in jobs.JOBS if job is not jobs.benchmark_matches]
)
def test_output_contains_every_document(results, docs, job):
    assert set(results.frame(job).doc_id) == set(docs.index)


@pytest.mark.parametrize(("name", "job"), JOBS_BY_SQL_NAME.items())
def test_job_matches_reference_sql(results, name, job):
    expected = run_reference_sql(job, results.data_dir, name)
    assert_same_table(results.table(job).select(range(expected.num_columns)), expected)


def test_rerun_matches_with_broadcast_disabled_and_shuffle_output_lost(spark, results):
    all_jobs = [corpus_pipeline.run, *jobs.JOBS]
    with losing_shuffle_output(spark, 25, 1.0), settings(spark, LARGE_DATA_SETTINGS):
        rerun_results = JobResults(spark, all_jobs, results.data_dir)
    for job in all_jobs:
        assert_same_table(rerun_results.table(job), results.table(job))


def test_quality_filter_agrees_with_labels(results, small_dir):
    report = results.frame(jobs.quality_report).merge(read_frame(small_dir, "labels"))
    assert not report.kept[report.base_failed].any()
    assert (report.kept == (report.quality == 1))[~report.base_failed].mean() > 0.99


def test_only_texts_with_pii_are_modified(results, docs):
    actual = results.frame(jobs.surrogate_texts, "doc_id").fillna({"text": ""})
    has_pii = docs.text.str.contains(r"@|555-\d{4}|\b\d{16}\b|\d+\.\d+\.\d+\.\d+")
    assert (
        has_pii.any()
        and (actual.text != docs.text).tolist()
        == has_pii.tolist()
        == (actual.n_entities > 0).tolist()
    )


def test_each_source_is_within_half_a_document_of_its_target(results):
    mixed = results.frame(jobs.source_mix)
    by_source = mixed.groupby("source", dropna=False)
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (mixed.pilot_taken <= mixed.taken).all() and (
        mixed.taken <= 3 * mixed["size"]
    ).all()


def test_identifies_language_of_held_out_documents(results, docs):
    actual = results.frame(jobs.document_languages, "doc_id")
    assert (actual.lang_pred == docs.lang)[
        actual.held_out & docs.lang.notna()
    ].mean() > 0.98
    assert (actual.lang_pred == "und").tolist() == [
        not any(map(str.isalpha, text)) for text in docs.text
    ]


def test_only_texts_with_hex_keys_are_flagged_for_random_secrets(results, docs):
    report = results.frame(jobs.secret_report, "doc_id")
    is_flagged = report.spans.str.contains("random")
    has_hex_key = docs.text.str.contains("[0-9a-fA-F]{40}")
    assert (is_flagged == has_hex_key)[docs.text != TEXT_WITH_SECRETS].all()


def test_known_secrets_match_reference_regexes(results, docs):
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    for row, text in zip(
        results.frame(jobs.secret_report, "doc_id").itertuples(), docs.text, strict=True
    ):
        matches = (
            (kind, m, min_len)
            for kind, (regex, min_len) in patterns.items()
            for m in re.finditer(regex, text)
        )
        spans = sorted(
            ((kind, *m.span()) for kind, m, min_len in matches if len(m[1]) >= min_len),
            key=lambda s: s[1],
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(span[0] == kind for span in spans) for kind in patterns
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()
            ).hexdigest()
        )


def test_license_name_positions_match_linear_scan(results, docs):
    names = [
        terms_of(name)
        for name in (
            "gnu general public license",
            "apache license",
            "cc by",
            "mit license",
        )
    ]
    for row, text in zip(
        results.table(jobs.license_report).sort_by("doc_id").to_pylist(),
        docs.text,
        strict=True,
    ):
        words = terms_of(text)
        starts = [
            pos
            for name in names
            for pos in range(len(words))
            if words[pos : pos + len(name)] == name
        ]
        expected = (
            len(words),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert (
            row["n_words"],
            row["n_base"],
            row["first_word"],
            row["last_word"],
        ) == expected


def test_shards_match_reference_maglev_hashing(results, docs):
    num_slots, owners, probes = 65_537, {}, {}
    for name in (f"shard-{i:05}" for i in range(64)):
        digest = hashlib.sha256(name.encode()).digest()
        probes[name] = [
            int.from_bytes(digest[:8]) % num_slots,
            int.from_bytes(digest[8:16]) % (num_slots - 1) + 1,
        ]
    for _, (name, probe) in zip(range(num_slots), cycle(probes.items())):
        while probe[0] in owners:
            probe[0] = sum(probe) % num_slots
        owners[probe[0]] = name
    hashes = [
        int.from_bytes(xxhash.xxh64_digest(str(doc_id).encode(), 42), signed=True)
        for doc_id in docs.index
    ]
    assert results.frame(jobs.document_shards, "doc_id").shard.tolist() == [
        owners[h % num_slots] for h in hashes
    ]


def test_placements_match_best_fit_decreasing_packing(results, docs):
    placements = results.frame(jobs.sequence_placements).fillna({"source": ""})
    assert placements.groupby("doc_id").length.sum().tolist() == [
        len(split_words(text)) for text in docs.text
    ]
    chunks, bins = placements.query("length > 0").itertuples(), []
    for chunk in sorted(
        chunks, key=lambda item: (-item.length, item.doc_id, item.start)
    ):
        candidates = [
            (bin_id, used)
            for bin_id, bin_chunks in enumerate(bins)
            if (used := sum(item.length for item in bin_chunks)) + chunk.length <= 2048
            and len({item.source for item in [*bin_chunks, chunk]}) <= 4
            and chunk.cluster not in {item.cluster for item in bin_chunks}
        ]
        bin_id, offset = max(
            candidates, key=lambda candidate: candidate[1], default=(len(bins), 0)
        )
        assert (chunk.sequence_id, chunk.offset) == (bin_id, offset)
        bins += [] if candidates else [[]]
        bins[bin_id].append(chunk)


def test_language_predictions_match_full_text_scoring(spark, results, docs):
    docs_df = read_table(spark, results.data_dir, "documents")
    identifier = LanguageIdentifier.fit(
        docs_df.filter("crc32(string(doc_id)) % 4 != 2")
    )
    model = identifier.classifier
    actual = results.frame(jobs.document_languages, "doc_id").query(
        "lang_pred != 'und'"
    )
    for row in actual.itertuples():
        buckets = hash_subwords(docs.text[row.Index], model.bits)
        logits = model.embeddings[buckets].sum(axis=0, dtype=float) @ model.weights
        exp_logits = np.exp(
            (logits - logits.max())
            * model.sharpness
            / (len(buckets) + model.half_length)
        )
        assert (row.lang_pred, row.score) == (
            identifier.languages[exp_logits.argmax()],
            pytest.approx(1 / exp_logits.sum(), 1e-3),
        )


def test_near_duplicates_match_brute_force(results, docs):
    expected = docs.index[brute_force_components(docs.text.tolist(), 85)]
    assert (
        results.frame(jobs.near_duplicates, "doc_id").component_id.tolist()
        == expected.tolist()
    )


def test_each_pipeline_stage_consumes_previous_stage_output(results, docs):
    filtered, deduped, near_deduped, mixed, packed = (
        results.stored(corpus_pipeline.run, n) for n, _ in corpus_pipeline.STAGES
    )
    assert all(
        list(stage.columns) == ["doc_id", *docs.columns]
        for stage in (filtered, deduped, near_deduped, mixed)
    )
    assert sorted(filtered.doc_id) == sorted(
        results.frame(jobs.quality_report).query("kept").doc_id
    )

    ranked = filtered.assign(
        chars=-filtered.text.str.len(),
        content=filtered.text.map(lambda text: "".join(split_words(text))),
    )
    assert sorted(deduped.doc_id) == sorted(
        ranked.sort_values(["chars", "doc_id"]).drop_duplicates("content").doc_id
    )
    ids = sorted(deduped.doc_id)
    assert sorted(near_deduped.doc_id) == [
        ids[i] for i in sorted(set(brute_force_components(docs.text[ids].tolist(), 80)))
    ]

    assert set(mixed.doc_id) < set(
        near_deduped.doc_id
    ) and mixed.doc_id.value_counts().max() in (2, 3)
    packed_word_counts = Counter(
        word for texts in packed.texts for text in texts for word in split_words(text)
    )
    assert packed_word_counts == Counter(
        word for text in mixed.text for word in split_words(text)
    )
    assert packed.n_words.max() <= 2048 and packed.n_words.mean() > 0.97 * 2048
    assert all(len(set(ids)) == len(ids) for ids in packed.doc_ids)


def test_empty_input_returns_empty_results_with_same_columns(
    spark, results, small_dir, tmp_path
):
    empty_docs = pq.read_schema(f"{small_dir}/documents.parquet").empty_table()
    actual = run_all_jobs(
        spark,
        tmp_path,
        documents=empty_docs,
        benchmark=pq.read_table(f"{small_dir}/benchmark.parquet"),
    )
    for job in [*jobs.JOBS, corpus_pipeline.run]:
        assert (actual.table(job).num_rows, actual.table(job).column_names) == (
            0,
            results.table(job).column_names,
        )
