"""The outbox drain avoids recomputation and skips delivered or dead-lettered events."""

from shoptally import Shop
from shoptally.operators.narrowing import near_in_time
from shoptally.streaming import outbox
from tests.support.exports import add_file, after_export
from tests.support.results import collect_rows, collect_values

# Synthetic event with a deliberately truncated payload.
MALFORMED_EVENT = {
    "event_id": "broken",
    "payload": "{cut off",
    "occurred_at": after_export(days=-400),
}


def test_first_batch_is_read_once(spark, export, target):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    shop = Shop(
        spark, export(outbox_event=[{}, {"processed_at": after_export()}])
    ).branch(target)
    batch_df = shop["outbox_event"].selectExpr("*", "string(NULL) AS folder")
    outbox.process_outbox_batch(shop, batch_df.mapInArrow(count_rows, batch_df.schema))
    assert collect_values(shop["delivered_event"], "event_id") == ["1"]
    assert rows_read.value == 2


def test_dead_letters_are_not_looked_up_again(spark, export, target, monkeypatch):
    looked_up_ids = []

    def spy_near_in_time(table, batch_df, *args):
        looked_up_ids.extend(collect_values(batch_df, "event_id"))
        return near_in_time(table, batch_df, *args)

    monkeypatch.setattr(outbox, "near_in_time", spy_near_in_time)
    input_dir = export(outbox_event=[MALFORMED_EVENT])
    outbox.run_stream_outbox_drain(spark, input_dir, target)
    add_file(input_dir, "outbox_event", [{"event_id": "new"}])
    outbox.run_stream_outbox_drain(spark, input_dir, target)
    assert looked_up_ids == ["new"]


def test_handles_duplicates_and_nulls_across_batches(spark, export, target):
    def make_events(batch_id: str) -> list[dict]:
        return [
            *[{"event_id": f"{batch_id} twice"}] * 2,
            {"event_id": f"{batch_id} no payload", "payload": None},
            {"event_id": f"{batch_id} no time", "occurred_at": None},
            {"event_id": None},
            {"event_id": "both"},
            MALFORMED_EVENT,
        ]

    input_dir = export(outbox_event=make_events("1"))
    outbox.run_stream_outbox_drain(spark, input_dir, target)
    add_file(input_dir, "outbox_event", make_events("2"))
    add_file(input_dir, "outbox_event", [])
    report_df = outbox.run_stream_outbox_drain(spark, input_dir, target)
    assert collect_rows(report_df, "event_id", "state", "retry_count") == [
        ("1 no payload", "DEAD", 10),
        ("1 no time", "DELIVERED", 1),
        ("1 twice", "DELIVERED", 1),
        ("2 no payload", "DEAD", 10),
        ("2 no time", "DELIVERED", 1),
        ("2 twice", "DELIVERED", 1),
        ("both", "DELIVERED", 1),
        ("broken", "DEAD", 10),
    ]
