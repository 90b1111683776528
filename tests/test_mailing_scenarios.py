"""The mailing run on small built tables: one behaviour per test (values made up)."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from builders import (T0, buyers_df, domains_df, line, lines_df, master_df, receipts_df,
                      write_folder)
from tardio.operators.contacts import (contactable_suppliers, first_available_email,
                                       override_recipients)
from tardio.operators.lines import (current_lines, current_overdue_lines, filter_overdue,
                                    filter_suppliers)
from tardio.operators.ordering import ensure_checkpoint_dir
from tardio.operators.reports import (message_html_part, report_column_widths,
                                      report_html_parts)
from tardio.plans import mailing, outbox
from tardio.plans.delivery_reports import resend_bounced_messages
from tardio.plans.history_reports import delivered_history_rows
from tardio.plans.outbox import plan_mailing
from tardio.schemas import OUTBOX_COLUMNS, REPORT_KEY
from tardio.sources import sinks

GOOD = "ana@example.com"
GOOD_CC = "cc@example.org"


def _master(spark, email=GOOD, cc=GOOD_CC, supplier_id=1, extra=()):
    rows = [(supplier_id, "Contacto", email, cc, None, 7), *extra]
    return master_df(spark, rows)


def _plan(spark, lines, master=None, buyers=None, **options):
    return plan_mailing(lines_df(spark, lines), master or _master(spark),
                        buyers or buyers_df(spark), domains_df(spark), **options)


def test_overdue_needs_open_and_late(spark):
    cases = [("1", 1), ("0", 1), ("1", 0), ("-1", 1), (None, 1), ("1", None)]
    rows = [line(i, qty_open=q, days_late=d) for i, (q, d) in enumerate(cases)]
    kept = filter_overdue(lines_df(spark, rows)).select("po_number").collect()
    assert [r.po_number for r in kept] == [0]


def test_latest_extraction_wins_even_when_it_arrives_first(spark):
    later = line(1, qty_open="0.00", extracted_at=T0 + dt.timedelta(days=2))
    earlier = line(1, qty_open="5.00", extracted_at=T0)
    got = current_lines(lines_df(spark, [later, earlier, earlier])).collect()
    assert len(got) == 1 and got[0].extracted_at == later["extracted_at"]


def test_extraction_with_missing_values_hides_an_older_overdue_one(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [line(1), line(1, qty_open=None, extracted_at=later),
            line(2), line(2, days_late=None, extracted_at=later),
            line(3, qty_open="0.00"), line(3, description=None, cost=None, extracted_at=later), line(4)]
    got = current_overdue_lines(lines_df(spark, rows)).orderBy("po_number").collect()
    assert got == lines_df(spark, [rows[5], rows[6]]).collect()


def test_two_warehouses_get_the_whole_report_each(spark):
    rows = [line(1, warehouse_id=1), line(2, warehouse_id=2, warehouse_name="Almacén 2")]
    plan = _plan(spark, rows)
    per_message = plan.report_lines().groupBy("dispatch_id").count().collect()
    assert sorted(r["count"] for r in per_message) == [2, 2]
    split = _plan(spark, rows, per_warehouse=True)
    assert sorted(r["count"] for r in split.report_lines().groupBy("dispatch_id")
                  .count().collect()) == [1, 1]


def test_missing_cc_drops_the_message_unless_not_required(spark):
    rows = [line(1)]
    assert _plan(spark, rows, _master(spark, cc=None)).outbox().count() == 0
    kept = _plan(spark, rows, _master(spark, cc=None), require_cc=False).outbox().collect()
    assert len(kept) == 1 and kept[0].mail_cc == "compras7@example.com"


def test_cc_mask_is_inverted_by_default(spark):
    invalid_cc = "cc@nomail.example.net"
    master = master_df(spark, [(1, "A", GOOD, GOOD_CC, None, 7),
                               (1, "B", "bo@example.com", invalid_cc, None, 7)])
    default = {r.email: r.clean_cc for r in _plan(spark, [line(1)], master).validated.collect()}
    assert default == {GOOD: None, "bo@example.com": invalid_cc}
    fixed = {r.email: r.clean_cc
             for r in _plan(spark, [line(1)], master, keep_cc="valid").validated.collect()}
    assert fixed == {GOOD: GOOD_CC, "bo@example.com": None}


def test_raw_address_is_sent_unless_clean_requested(spark):
    master = _master(spark, email="Ana <ana@example.com>")
    raw = _plan(spark, [line(1)], master).outbox().first()
    assert raw.mail_to == "Ana <ana@example.com>"
    assert raw.mail_cc == "compras7@example.com," + GOOD_CC
    clean = _plan(spark, [line(1)], master, addresses="clean").outbox().first()
    assert clean.mail_to == GOOD and clean.mail_cc == "compras7@example.com," + GOOD_CC


def test_two_contacts_two_messages_without_doubled_lines(spark):
    master = master_df(spark, [(1, "A", GOOD, GOOD_CC, None, 7),
                               (1, "B", "bo@example.com", GOOD_CC, None, 7),
                               (1, "B", "bo@example.com", GOOD_CC, None, 7)])
    plan = _plan(spark, [line(1), line(2)], master)
    assert plan.outbox().count() == 2
    counts = [r["count"] for r in plan.report_lines().groupBy("dispatch_id").count().collect()]
    assert sorted(counts) == [2, 2]


def test_contact_rows_differing_only_by_name_share_a_message(spark):
    master = master_df(spark, [(1, "A", GOOD, GOOD_CC, None, 7),
                               (1, "a", GOOD, GOOD_CC, None, 8)])
    assert _plan(spark, [line(1)], master).outbox().count() == 1


def test_only_email2_passes_the_contact_test_but_not_cleaning(spark):
    master = master_df(spark, [(1, "A", "", GOOD, None, 7)])
    contacts = contactable_suppliers(master).collect()
    assert len(contacts) == 1 and contacts[0].email == ""
    assert first_available_email(master).first().email == GOOD
    assert _plan(spark, [line(1)], master).outbox().count() == 0


def test_unknown_buyer_has_no_sender_and_others_still_go(spark):
    rows = [line(1, buyer_id=7), line(2, buyer_id=99, buyer_name="Compras 99")]
    plan = _plan(spark, rows)
    status = {r.buyer_id: r.status for r in plan.statused.collect()}
    assert status == {7: "ready", 99: "no_sender"}
    assert [r.buyer_id for r in plan.outbox().collect()] == [7]


def test_blank_credential_is_no_credential(spark):
    plan = _plan(spark, [line(1)], buyers=buyers_df(spark, [(7, "c7@example.com", "")]))
    assert [r.status for r in plan.statused.collect()] == ["no_credential"]


def test_no_overdue_lines_give_an_empty_outbox_with_its_schema(spark):
    out = _plan(spark, [line(1, days_late=0)]).outbox()
    assert out.count() == 0 and out.columns == OUTBOX_COLUMNS


def test_branch_heading_and_cells_are_escaped(spark):
    rows = [line(1, branch_name="A & <B>", description='Codo 1/2" <x> & y')]
    html = _plan(spark, rows).outbox().first().html_body
    assert "<h2>Reporte de Backorder - A &amp; &lt;B&gt;</h2>" in html
    assert '<td>Codo 1/2" &lt;x&gt; &amp; y</td>' in html


def test_parts_of_a_report_join_to_its_body(spark):
    rows = [line(i, item=f"Pieza {i % 7}", supplier_id=1 + i % 3 // 2,
                 created_date=dt.date(2025, 5, 1 + i % 5)) for i in range(40)]
    rows += [line(99, supplier_id=2, branch_id=4, branch_name="Única", supplier_name=None)]
    plan = _plan(spark, rows, _master(spark, extra=[(2, "c", GOOD, GOOD_CC, None, 7)]))
    parts = (plan.messages.join(report_html_parts(plan.overdue, plan.key, 6), plan.key)
             .select("dispatch_id", "part", message_html_part(F.col("branch_name")).alias("html"))
             .orderBy("part").collect())
    assert len(parts) > 8 and all(p.html.count("<tr>") <= 7 for p in parts)
    bodies = {}
    for p in parts:
        bodies[p.dispatch_id] = bodies.get(p.dispatch_id, "") + p.html
    assert bodies == {r.dispatch_id: r.html_body for r in plan.outbox().collect()}


def test_trial_run_reaches_only_test_recipients(spark, scratch):
    write_folder(spark, scratch, mail_domains=domains_df(spark), buyer_accounts=buyers_df(spark),
                 backorder_lines=lines_df(spark, [line(i, supplier_id=i) for i in (1, 2, 3, 4)]),
                 supplier_master=master_df(spark, [
                     (1, "a", None, None, None, None), (1, "b", "x", "y", None, 7),
                     (2, "c", GOOD, GOOD_CC, None, 7), (3, "d", GOOD, GOOD_CC, None, 7)]))
    got = mailing.trial_run_outbox(spark, scratch, [1, 2, 4], 2, "a@example.com", "b@example.org")
    assert sorted((r.supplier_id, r.mail_to, r.mail_cc) for r in got.collect()) == [
        (1, "b@example.org", "compras7@example.com,a@example.com"),
        (2, "a@example.com", "compras7@example.com,b@example.org")]
    assert mailing.trial_run_outbox(spark, scratch, []).count() == 0


def test_restriction_to_suppliers_and_their_test_contacts(spark):
    rows = [line(1, supplier_id=95), line(2, supplier_id=21), line(3, supplier_id=95, days_late=0),
            line(4, supplier_id=8), line(5, supplier_id=None)]
    overdue = filter_overdue(lines_df(spark, rows))
    kept = {n: sorted(r.po_number for r in filter_suppliers(overdue, ids).collect())
            for n, ids in (("pair", (95, 21)), ("one", [21, 77]), ("none", []))}
    assert kept == {"pair": [1, 2], "one": [2], "none": []}
    master = master_df(spark, [(95, "a", GOOD, None, None, 3), (95, "a", None, None, None, 4),
                               (95, "b", None, None, None, None), (21, "c", GOOD, None, None, 3),
                               (8, "d", GOOD, None, None, 3)])
    got = override_recipients(master, (95, 21), 95, "A", "B", 7).collect()
    assert sorted(map(tuple, got)) == [(21, "c", "B", "A", 7), (95, "a", "A", "B", 7),
                                       (95, "b", "A", "B", 7)]


def test_report_rows_follow_line_order(spark):
    rows = [line(3, created_date=dt.date(2025, 5, 1), item="C"),
            line(1, created_date=dt.date(2025, 6, 1), item="A"),
            line(2, created_date=dt.date(2025, 5, 1), item="B")]
    html = _plan(spark, rows).outbox().first().html_body
    assert html.index("EDP-B") < html.index("EDP-C") < html.index("EDP-A")


def test_column_widths(spark):
    rows = [line(1, item="1234", qty_open="0.00", days_late=5)]
    lines = lines_df(spark, rows).withColumn("qty_received", F.lit(0).cast("decimal(18,2)"))
    widths = {r.label: r.width for r in report_column_widths(lines, REPORT_KEY).collect()}
    assert widths["EDP"] == 12
    assert widths["NUEVA FECHA COMPROMISO"] == 26
    assert widths["CANTIDAD RECIBIDA"] == len("CANTIDAD RECIBIDA") + 4


def test_outbox_never_carries_the_credential(spark):
    out = _plan(spark, [line(1)]).outbox()
    assert "credential_ref" not in out.columns


def _receipt(delivered, mail_to=GOOD, sent_at=dt.datetime(2026, 1, 12, 8, 0)):
    return ("rc-1", 1, 1, 7, 1, mail_to, "compras7@example.com", sent_at,
            sent_at + dt.timedelta(seconds=5), delivered, None if delivered else "550")


def test_history_append_twice_dry_run_and_failed_delivery(spark, scratch):
    plan = _plan(spark, [line(1), line(2)])
    rows = delivered_history_rows(plan, receipts_df(spark, [_receipt(True, mail_to=" ANA@example.com")]))
    path = f"{scratch}/history"
    assert sinks.append_send_history(rows, path, dry_run=True) == 0
    assert not sinks.path_exists(spark, path)
    assert sinks.append_send_history(rows, path, dry_run=False) == 2
    assert sinks.append_send_history(rows, path, dry_run=False) == 2
    assert spark.read.parquet(path).count() == 4
    bounced = delivered_history_rows(plan, receipts_df(spark, [_receipt(False)]))
    assert bounced.count() == 0


def test_unreported_backlog_names_where_each_report_stops(spark):
    from decimal import Decimal

    from tardio.operators.dispatch import unreported_backlog

    lines = [line(1, supplier_id=1), line(2, supplier_id=2),
             line(3, supplier_id=3), line(3, 2, supplier_id=3),
             line(4, supplier_id=4), line(5, supplier_id=5, buyer_id=8),
             line(6, supplier_id=6, buyer_id=9), line(7, supplier_id=None)]
    master = master_df(spark, [
        (1, "Contacto", GOOD, GOOD_CC, None, 7),
        (3, "Contacto", "ana@localhost", GOOD_CC, None, 7),
        (4, "Contacto", "ana@nomail.example.net", GOOD_CC, None, 7),
        (5, "Contacto", GOOD, GOOD_CC, None, 7),
        (6, "Contacto", GOOD, GOOD_CC, None, 7)])
    buyers = buyers_df(spark, [(7, "compras7@example.com", "ref-7"),
                               (9, "compras9@example.com", "")])
    plan = _plan(spark, lines, master, buyers)
    got = unreported_backlog(plan.overdue, plan.dispatch, contactable_suppliers(master),
                             domains_df(spark), plan.key).collect()
    assert {(r.supplier_id, r.reason, r.lines) for r in got} == {
        (2, "no_contact", 1), (3, "unparseable_address", 2), (4, "undeliverable_address", 1),
        (5, "no_sender", 1), (6, "no_credential", 1), (None, "missing_key", 1)}
    assert {r.supplier_id: r.open_value for r in got}[3] == Decimal("20.0000")
    sent = {r.supplier_id for r in plan.messages.collect()}
    assert sent == {1}


def test_ranked_report_lines_are_stored_as_values_not_html(spark):
    def stored():
        root = urlparse(ensure_checkpoint_dir(spark)).path
        return sum(p.stat().st_size for p in Path(root).rglob("*") if p.is_file())

    rows, before = lines_df(spark, [line(i) for i in range(5000)]), stored()
    assert report_html_parts(rows, REPORT_KEY).count() == 5
    assert 0 < stored() - before < 500_000


def test_lines_of_a_report_are_written_once_for_all_its_messages(spark, scratch, monkeypatch):
    rows = [line(1, warehouse_id=1), line(2, warehouse_id=2), line(2, warehouse_id=2),
            line(3, branch_id=2), line(4, buyer_id=None)]
    master = _master(spark, extra=[(1, "Otro", "eva@example.com", GOOD_CC, None, 7)])
    write_folder(spark, scratch, backorder_lines=lines_df(spark, rows), supplier_master=master,
                 buyer_accounts=buyers_df(spark), mail_domains=domains_df(spark))
    written, export = [], sinks.export_reports

    def counted(report_lines, path, copies=None):
        written.append(report_lines.count())
        export(report_lines, path, copies)

    monkeypatch.setattr(sinks, "export_reports", counted)
    got = mailing.export_report_files(spark, scratch).groupBy("dispatch_id").agg(
        F.sort_array(F.collect_list("po_number")).alias("lines")).collect()
    assert sorted(r.lines for r in got) == [[1, 2]] * 4 + [[3]] * 2
    assert written == [3]


def test_only_reports_sent_again_are_rendered_again(spark, scratch, monkeypatch):
    rows = [line(1), line(2, warehouse_id=2), line(2, warehouse_id=2), line(3, supplier_id=2),
            line(4, supplier_id=3), line(5, supplier_id=None), line(6, branch_id=2)]
    write_folder(
        spark, scratch, backorder_lines=lines_df(spark, rows), buyer_accounts=buyers_df(spark),
        mail_domains=domains_df(spark), supplier_master=master_df(spark, [
            (i, "c", f"s{i}@example.com", GOOD_CC, other, 7)
            for i, other in ((1, "x1@example.com"), (2, None), (3, "x3@example.com"))]),
        delivery_receipts=receipts_df(spark, [
            ("r1", 1, 1, 7, 1, "s1@example.com", "b", T0, T0, False, "full"),
            ("r2", 2, 1, 7, 1, "s2@example.com", "b", T0, T0, False, "full"),
            ("r3", 2, 1, 7, 1, GOOD_CC, "b", T0, T0, False, "full"),
            ("r4", 3, 1, 7, 1, "s3@example.com", "b", T0, T0, True, None)]))
    rendered, render = [], outbox.report_table_html

    def counted(lines, key):
        rendered.append(lines.count())
        return render(lines, key)

    monkeypatch.setattr(outbox, "report_table_html", counted)
    got = resend_bounced_messages(spark, scratch, f"{scratch}/unsent").collect()
    assert [(r.supplier_id, r.bounced_to, r.mail_to) for r in got] == [
        (1, "s1@example.com", "x1@example.com")]
    assert got[0].html_body.count("<tr>") == 3  # the heading and both lines of the report
    assert [r.supplier_id for r in spark.read.parquet(f"{scratch}/unsent").collect()] == [2]
    assert rendered == [2]
