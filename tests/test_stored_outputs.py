"""Tests for stored job outputs and their use as inputs to downstream stages."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from docketry.plans import (
    audits,
    end_to_end,
    extraction,
    intake,
    maintenance,
    noise_model,
    scans,
    stages,
    ticketing,
    values,
    vocabulary,
    weight_study,
)
from docketry.run import Run, load_settings
from docketry.schemas import (
    AUDITED_LABELS,
    CATALOG,
    CSV_RECORDS,
    DOCUMENT_ROWS,
    EXTRACTOR_CALLS,
    LAYOUTS,
    MAPPING,
    MATCH_TASKS,
    OCR_TASKS,
    EXTERNAL_CALLS,
    REPLIES,
    RESULT_FILES,
    RESULTS,
    TASK_REQUESTS,
    TICKETS,
    UPLOAD_EVENTS,
    Table,
    quarantine_of,
)
from docketry.settings import Location, Thresholds
from docketry.streaming import documents as streams
from tests.brute_force import Tables, assert_right, documents, learning
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_rows import HEADER, RESPONSES, WEIGHT_FIELDS, at, result, success
from tests.tables import write_tables

UPLOADS = [
    (1, "in", "good.jpg", 1, 10, at(0)),
    (2, "in", "no number.png", 2, 10, at(1)),
    (3, "in", "unread.jpg", 404, 10, at(2)),
    (4, "in", "notes.doc", 1, 10, at(3)),
]


def with_upstream_inputs(settings, **folders):
    """Return a copy of `settings` that reads the given tables from the output folders of upstream jobs."""
    formats = {table: "files" if table == "kv_files" else "stored" for table in folders}
    inputs = {
        table: Location(f"{settings.output_dir}/{name}", formats[table])
        for table, name in folders.items()
    }
    return replace(settings, inputs=inputs)


def test_receive_images_is_idempotent(spark, data_dir, settings, stored):
    first_run = intake.receive_images(spark, data_dir, settings).collect()
    output_tables = (MAPPING, CATALOG, OCR_TASKS, quarantine_of(UPLOAD_EVENTS))
    snapshots = [collect_rows(stored(table)) for table in output_tables]
    assert_same_rows(
        intake.receive_images(spark, data_dir, settings).collect(), first_run
    )
    folders = dict(maintenance.compact_tables(spark, "", settings).collect())
    for table, rows in zip(output_tables, snapshots, strict=True):
        assert_same_rows(collect_rows(spark.read.parquet(folders[table.name])), rows)

    accepted = [row for row in first_run if row.status_code == 204]
    tasks = stored(OCR_TASKS).select("task_id", "file_name", "field_map").collect()
    assert_same_rows(
        tasks,
        [(row.event_id, row.mapped_name, dict(WEIGHT_FIELDS)) for row in accepted],
    )
    quarantined = (
        stored(quarantine_of(UPLOAD_EVENTS)).select("event_id", "reason").collect()
    )
    assert_same_rows(
        quarantined,
        [(row.event_id, row.message) for row in first_run if row.status_code == 400],
    )

    new_mappings = {
        row.file_name: row.mapped_name for row in accepted if row.known_name is None
    }
    assert len({name[:36] for name in new_mappings.values()}) == len(new_mappings)
    assert_same_rows(
        stored(MAPPING).drop("is_new").collect(),
        [*Tables(data_dir).name_mappings, *new_mappings.items()],
    )


def test_individual_stages_produce_same_tickets_as_end_to_end_pipeline(
    spark, tmp_path, settings, stored
):
    input_dir = write_tables(
        tmp_path / "data", upload_events=UPLOADS, ocr_responses=RESPONSES
    )
    intake.receive_images(spark, input_dir, settings)
    scans.process_images(
        spark,
        input_dir,
        with_upstream_inputs(
            settings, task_requests="ocr_tasks", image_objects="image_objects"
        ),
    )
    extraction.extract_fields_from_csv(
        spark,
        input_dir,
        with_upstream_inputs(
            settings, task_requests="match_tasks", kv_files="kv_files"
        ),
    )
    ticketing.load_tickets(
        spark,
        input_dir,
        with_upstream_inputs(
            settings, result_files="results", image_objects="image_objects"
        ),
    )
    stepwise_tickets = stored(TICKETS).orderBy("event_id").collect()

    checks = {"extremeValueCheck": True, "decimalPlaceCheck": True}
    expected = result(
        success("1200.500", **checks),
        image_url=f"ticket-images/{stepwise_tickets[0].doc_id}.jpg",
    )
    assert [ticket.event_id for ticket in stepwise_tickets] == [1, 2]
    assert json.loads(stepwise_tickets[0].ticket_json) == json.loads(expected)

    extraction.export_results(spark, "", settings)
    exported = {
        file.name: file.read_text()
        for file in Path(settings.output_dir, "result_files").iterdir()
    }
    assert exported == dict(stored(RESULTS).select("file_name", "file_text").collect())

    end_to_end.uploads_to_tickets(
        spark, input_dir, replace(settings, output_dir=str(tmp_path / "whole"))
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/whole/tickets/*").collect(), stepwise_tickets
    )


def test_streaming_stages_consume_upstream_outputs(spark, tmp_path, settings):
    input_dir = write_tables(
        tmp_path / "data", upload_events=UPLOADS, ocr_responses=RESPONSES
    )
    settings = replace(settings, backlog_batches=1)
    image_inputs = {"image_objects": "image_objects"}
    ocr_inputs = {"ocr_fields": "document_rows"}
    streams.stream_receive_images(spark, input_dir, settings)
    streams.stream_process_images(
        spark,
        input_dir,
        with_upstream_inputs(settings, task_requests="ocr_tasks", **image_inputs),
    )
    streams.stream_extract_fields(
        spark,
        input_dir,
        with_upstream_inputs(settings, task_requests="match_tasks", **ocr_inputs),
    )
    tickets = streams.stream_load_tickets(
        spark,
        input_dir,
        with_upstream_inputs(settings, result_files="results", **image_inputs),
    ).collect()
    assert {
        row.event_id: json.loads(row.ticket_json)["total weight"]["value"]
        for row in tickets
    } == {
        1: "1200.500",
        2: None,
    }


def test_later_uploads_can_invalidate_stored_tickets(spark, tmp_path, settings, stored):
    mappings = [("no number.png", "a.png"), ("second.png", "a2.png")]
    initial_uploads = [*UPLOADS[:2], (5, "in", "stays.png", 1, 10, at(0))]
    later_uploads = [
        (6, "in", "good.jpg", 404, 10, at(9)),
        (7, "in", "second.png", 404, 10, at(9)),
    ]
    for run_index, (uploads, expected_ids) in enumerate(
        [(initial_uploads, [1, 2, 5]), (later_uploads, [5])]
    ):
        input_dir = write_tables(
            tmp_path / str(run_index),
            upload_events=uploads,
            ocr_responses=RESPONSES,
            name_mappings=mappings,
        )
        end_to_end.uploads_to_tickets(spark, input_dir, settings)
        assert (
            sorted(ticket.event_id for ticket in stored(TICKETS).collect())
            == expected_ids
        )


def test_end_to_end_pipeline_stores_output_of_each_stage(
    spark, tmp_path, settings, stored
):
    seed_tables = {
        "name_mappings": [("no number.png", "a.png")],
        "image_objects": [("a_small.png", 9, 1, at(0))],
    }
    input_dir = write_tables(
        tmp_path, upload_events=UPLOADS, ocr_responses=RESPONSES, **seed_tables
    )
    end_to_end.uploads_to_tickets(spark, input_dir, settings)
    assert [
        stored(table).count()
        for table in (MAPPING, CATALOG, DOCUMENT_ROWS, RESULTS, TICKETS)
    ] == [3, 4, 2, 2, 1]
    assert [
        stored(quarantine_of(table)).first().reason
        for table in (UPLOAD_EVENTS, TASK_REQUESTS, RESULT_FILES)
    ] == [
        "File format doc is not supported",
        "ocr",
        "Cannot reconcile filename to unique image",
    ]


def test_process_images_is_idempotent(spark, data_dir, settings, stored):
    for _ in range(2):
        outcomes = scans.process_images(spark, data_dir, settings).collect()
    csv_texts = [
        file.read_bytes().decode()
        for file in Path(settings.output_dir, "kv_files").iterdir()
    ]
    assert sorted(
        len(documents.parse_csv_records(text)) for text in csv_texts
    ) == sorted(r.n_rows for r in outcomes if r.is_current)
    tasks = stored(MATCH_TASKS).select("task_id", "file_name").collect()
    assert_same_rows(
        tasks, [(row.task_id, row.csv_name) for row in outcomes if not row.problem]
    )
    quarantined = (
        stored(quarantine_of(TASK_REQUESTS)).select("task_id", "reason").collect()
    )
    assert_same_rows(
        quarantined, [(row.task_id, row.problem) for row in outcomes if row.problem]
    )


def test_new_result_fully_overwrites_previous_result(spark, tmp_path, settings, stored):
    rows = [("d", 0, "Total Weigh", 1.0, "5", 1.0)]
    two_field_task = (1, "match", "b", "d.csv", [("date", "x"), *WEIGHT_FIELDS], at(0))
    extraction.write_result_json(
        spark,
        write_tables(tmp_path / "1", task_requests=[two_field_task], ocr_fields=rows),
        settings,
    )
    assert [entry.success for entry in stored(RESULTS).first().fields] == [False, False]

    input_dir = write_tables(
        tmp_path / "2",
        task_requests=[(2, "match", "b", "d.csv", WEIGHT_FIELDS, at(1))],
        ocr_fields=rows,
    )
    extraction.write_result_json(
        spark, input_dir, replace(settings, thresholds=Thresholds(likelihood=0.05))
    )
    actual = json.loads(Path(settings.output_dir, "result_files/d.json").read_text())
    assert actual == json.loads(
        result(success("5", extremeValueCheck=True, decimalPlaceCheck=True))
    )


def test_malformed_records_and_tasks_with_missing_files_are_quarantined(
    spark, tmp_path, settings, stored
):
    files = [("d.csv", f"{HEADER}\n0,total weight,1,5,1\n1,cut\n", at(0))]
    tasks = [
        (task_id, "match_csv", "b", name, WEIGHT_FIELDS, at(0))
        for task_id, name in enumerate(["d.csv", "gone.csv", ""])
    ]
    extraction.extract_fields_from_csv(
        spark, write_tables(tmp_path, task_requests=tasks, kv_files=files), settings
    )
    assert stored(quarantine_of(CSV_RECORDS)).collect() == [
        ("d.csv", 1, "1,cut", "wrong number of cells")
    ]
    assert dict(
        stored(quarantine_of(TASK_REQUESTS)).select("task_id", "reason").collect()
    ) == {
        1: "File cannot be found",
        2: "name is not provided. Make sure you have property name in the request",
    }


def test_external_reply_is_merged_into_matching_result_field(
    spark, tmp_path, settings, stored
):
    tasks = [
        (
            1,
            "match",
            "b",
            "d.csv",
            [("volume", "outside"), ("haulier", "silent")],
            at(0),
        )
    ]
    rows = [("d", 0, "Volume", 1, "6 m3", 1), ("d", 1, "Haulier", 1, "x", 1)]
    reply = {**success("6", rangeCheck=False), "unit": "m3"}
    replies = [(1, "outside_d", json.dumps(reply), at(20))]
    input_dir = write_tables(
        tmp_path / "data", task_requests=tasks, ocr_fields=rows, match_replies=replies
    )
    for _ in range(2):
        extraction.call_outside_extractors(spark, input_dir, settings)
        actual = json.loads(stored(RESULTS).first().file_text)
        assert (
            actual["volume"] == reply
            and actual["haulier"]["error"]["type"] == "timeout"
        )
        calls = collect_rows(
            stored(EXTERNAL_CALLS).select("topic", "value_string", "sent_ts")
        )
        assert sorted(calls) == [("outside_d", "6 m3", at(0)), ("silent_d", "x", at(0))]


def test_backfill_and_recheck_propagate_to_ticket(spark, tmp_path, settings, stored):
    tables = {
        "task_requests": [(1, "match", "b", "d.csv", WEIGHT_FIELDS, at(0))],
        "ocr_fields": [
            ("d", 0, "Total Weigh", 1, "5", 1),
            ("d", 1, "Net Weight", 1, "900", 1),
        ],
        "image_objects": [("d.png", 1, 1, at(0))],
    }
    lenient_settings = replace(settings, thresholds=Thresholds(likelihood=0.05))
    extraction.extract_document_fields(
        spark, write_tables(tmp_path / "1", **tables), lenient_settings
    )
    input_dir = write_tables(tmp_path / "2", **tables, reference_weights=[(900.0,)])
    stream_settings = replace(
        with_upstream_inputs(settings, result_files="results"), backlog_batches=1
    )
    streams.stream_load_tickets(spark, input_dir, stream_settings)
    for is_first_run in (True, False):
        backfill_df = extraction.backfill_new_field(spark, input_dir, settings).select(
            "field", "is_added", "success"
        )
        assert sorted(backfill_df.collect()) == [
            ("net weight", is_first_run, True),
            ("total weight", False, True),
        ]
        assert (
            weight_study.recheck_stored_weights(spark, input_dir, settings)
            .first()
            .changed
            == is_first_run
        )

    [ticket] = streams.stream_load_tickets(spark, input_dir, stream_settings).collect()
    overrides = {
        "net weight": success("900", extremeValueCheck=True, decimalPlaceCheck=True)
    }
    overrides["extractedFields"] = ["total weight", "net weight"]
    expected = result(
        success("5", extremeValueCheck=False, decimalPlaceCheck=True),
        **overrides,
        image_url=ticket.image_url,
    )
    assert (ticket.n_versions, json.loads(ticket.ticket_json)) == (
        3,
        json.loads(expected),
    )


def test_amendments_persist_until_superseded_by_newer_task(spark, tmp_path, settings):
    def export_result(folder):
        return json.loads(
            extraction.write_result_json(spark, folder, settings).first().result_json
        )

    task = (1, "match", "b", "d.csv", [*WEIGHT_FIELDS, ("volume", "far")], at(0))
    rows = [
        ("d", 0, "Total Weight", 1, "5", 1),
        ("d", 1, "Net Weight", 1, "900", 1),
        ("d", 2, "Volume", 1, "6", 1),
    ]
    input_dir = write_tables(tmp_path / "1", task_requests=[task], ocr_fields=rows)
    extraction.backfill_new_field(spark, input_dir, settings)
    weight_study.recheck_stored_weights(
        spark, write_tables(tmp_path / "2", reference_weights=[(900.0,)]), settings
    )
    replies = [(1, "far_d", json.dumps(success("6")), at(1))]
    input_dir = write_tables(
        tmp_path / "3", task_requests=[task], ocr_fields=rows, match_replies=replies
    )
    extraction.call_outside_extractors(spark, input_dir, settings)

    amended = export_result(input_dir)
    assert amended["extractedFields"] == ["total weight", "volume", "net weight"]
    assert amended["total weight"]["checks"]["extremeValueCheck"] is False
    assert (amended["volume"], amended["net weight"]["value"]) == (success("6"), "900")
    newer_input_dir = write_tables(
        tmp_path / "4",
        task_requests=[(2, *task[1:4], WEIGHT_FIELDS, at(1))],
        ocr_fields=rows,
    )
    assert export_result(newer_input_dir)["extractedFields"] == ["total weight"]


def test_backfill_is_idempotent(spark, data_dir, settings):
    first_run_df, second_run_df = (
        extraction.backfill_new_field(spark, data_dir, settings) for _ in range(2)
    )
    assert second_run_df.where("is_added").isEmpty()
    assert_same_rows(
        second_run_df.drop("is_added").collect(),
        first_run_df.drop("is_added").collect(),
    )


def test_repair_name_collisions_is_idempotent(spark, data_dir, settings, stored):
    assert not intake.repair_name_collisions(spark, data_dir, settings).isEmpty()
    assert intake.repair_name_collisions(spark, data_dir, settings).isEmpty()
    assert stored(MAPPING).count() == len(Tables(data_dir).name_mappings)


def test_repeated_refresh_does_not_duplicate_weights(spark, data_dir, settings):
    weight_study.refresh_reference_weights(spark, data_dir, settings)
    second_run_df = weight_study.refresh_reference_weights(spark, data_dir, settings)
    assert_right("refresh_reference_weights", Tables(data_dir), second_run_df)


def test_recheck_updates_only_extreme_value_flag(spark, tmp_path, settings, stored):
    def make_result_json(passes_check):
        return result(
            success("5", extremeValueCheck=passes_check, other=True),
            note=[None, {"é": 1.5}, 10**42 + 1],
        )

    events = [
        (1, "b", "stale.json", make_result_json(True), at(0)),
        (2, "b", "fine.json", make_result_json(False), at(0)),
    ]
    input_dir = write_tables(
        tmp_path, result_files=events, reference_weights=[(900.0,)]
    )
    weight_study.recheck_stored_weights(spark, input_dir, settings)
    [updated] = stored(RESULTS).collect()
    assert (updated.file_name, json.loads(updated.file_text)) == (
        "stale.json",
        json.loads(make_result_json(False)),
    )


def test_scoring_uses_stored_mixture_model(spark, data_dir, tmp_path, settings):
    means = sorted(
        row.mean
        for row in weight_study.fit_weight_mixture(spark, data_dir, settings).collect()
    )
    no_weights_dir = write_tables(
        tmp_path, extractor_calls=[(1, "totalWeight", "t", "900", at(0))]
    )
    assert (
        weight_study.score_weight_likelihood(spark, no_weights_dir, settings)
        .first()
        .means
        == means
    )


def test_density_curve_uses_current_reference_weights(spark, tmp_path, settings):
    for base_weight in (100.0, 5000.0):
        input_dir = write_tables(
            tmp_path / str(base_weight),
            reference_weights=[(base_weight + offset,) for offset in range(9)],
        )
        assert (
            min(
                weight_study.mixture_density_curve(spark, input_dir, settings)
                .first()
                .means
            )
            >= base_weight
        )


def test_every_extractor_call_gets_reply_or_is_quarantined(
    spark, data_dir, settings, stored
):
    report = values.dispatch_extractors(spark, data_dir, settings).collect()
    replies = {
        row.call_id: json.loads(row.reply_json) for row in stored(REPLIES).collect()
    }
    assert all(
        list(reply) == ["success", "error", "value", "checks"]
        for reply in replies.values()
    )
    expected_replies = {
        row.call_id: (row.success, row.value)
        for row in report
        if row.route != "rejected"
    }
    assert {
        call_id: (reply["success"], reply["value"])
        for call_id, reply in replies.items()
    } == expected_replies
    assert stored(quarantine_of(EXTRACTOR_CALLS)).count() == len(report) - len(
        expected_replies
    )


def test_each_document_is_in_exactly_one_work_list(spark, data_dir, settings, stored):
    progress = (
        audits.reconcile_stages(spark, data_dir, settings)
        .select("doc_id", "next_stage")
        .collect()
    )
    work_lists = {
        stage: Table(f"work_lists/{stage}", {"doc_id": "string"})
        for stage in ("upload", "ocr", "match", "load")
    }
    assert_same_rows(
        [
            (row.doc_id, stage)
            for stage in work_lists
            for row in stored(work_lists[stage]).collect()
        ],
        progress,
    )


def test_tuned_rates_and_thresholds_load_as_settings(spark, data_dir, settings):
    noise_model.fit_noise_rates(spark, data_dir, settings)
    best = (
        noise_model.threshold_sweep(spark, data_dir, settings).where("is_best").first()
    )
    tuned_settings = load_settings(
        spark,
        *(
            f"{settings.output_dir}/settings/{name}.json"
            for name in ("rates", "thresholds")
        ),
    )
    assert list(tuned_settings.rates) == pytest.approx(
        learning.fit_rates(learning.pairs(Tables(data_dir)))
    )
    assert tuned_settings.thresholds == Thresholds(*best[:2])


def test_image_store_is_reseeded_only_when_inputs_change(spark, tmp_path, settings):
    input_dir = write_tables(
        tmp_path / "in",
        name_mappings=[("a.jpg", "x.jpg")],
        image_objects=[("x.jpg", 1, 10, at(0))],
    )

    def seed_and_count():
        ctx = Run(spark, input_dir, settings, reads=stages.INTAKE_INPUTS)
        stages.seed_image_store(ctx)
        return [
            (len(table.folders()), table.read().count())
            for table in map(ctx.stored, (MAPPING, CATALOG))
        ]

    assert seed_and_count() == seed_and_count() == [(1, 1), (1, 1)]
    write_tables(
        input_dir,
        name_mappings=[("b.jpg", "y.jpg")],
        image_objects=[("y.jpg", 2, 10, at(0))],
    )
    assert seed_and_count() == seed_and_count() == [(2, 2), (2, 2)]


def test_noise_rates_can_be_fitted_on_audited_labels(spark, tmp_path, settings, stored):
    labels = ["Date", "Date", " Date: ", "DATE", "Rate", None]
    samples = [
        (sample_id, str(sample_id), "Date:", 1, "x", 1, label)
        for sample_id, label in enumerate(labels)
    ]
    noise_model.audit_hand_labels(
        spark,
        write_tables(tmp_path, labelled_fields=[*samples, (9, *samples[0][1:])]),
        settings,
    )
    quarantined_df = stored(quarantine_of(AUDITED_LABELS)).select(
        "sample_id", "reason", "consensus"
    )
    assert sorted(quarantined_df.collect()) == [
        (4, "disputed", "date"),
        (5, "skipped", "date"),
        (9, "pasted", "date"),
    ]
    fit_df = noise_model.fit_noise_rates(
        spark, "", with_upstream_inputs(settings, labelled_fields="clean_labels")
    )
    assert dict(fit_df.select("operation", "rate_per_char").collect()) == {
        "ins": 4 / 20,
        "del": 0,
        "rep": 3 / 20,
    }


def test_multi_pass_layout_discovery_stores_correct_layouts(
    spark, data_dir, settings, stored, monkeypatch
):
    monkeypatch.setattr("docketry.operators.layouts.MODELS_PER_PASS", 25)
    monkeypatch.setattr("docketry.operators.layouts._LABELS_AT_ONCE", 16)
    report_df = vocabulary.discover_ticket_layouts(spark, data_dir, settings)
    assert_right("discover_ticket_layouts", Tables(data_dir), report_df)
    models_df = report_df.where("doc_id = layout_id").select(
        "layout_id", "n_labels", "layout_size", "absent_share"
    )
    stored_layouts_df = stored(LAYOUTS).selectExpr(
        "layout_id", "size(labels)", "layout_size", "absent_share"
    )
    assert_same_rows(stored_layouts_df.collect(), models_df.collect())
    assert stored_layouts_df.count() > 25
