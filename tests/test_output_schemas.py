"""Every job returns exactly its documented columns and types, on odd tables."""

import pytest

from livearrivals import jobs, stream_jobs
from tests.conftest import data_root

TABLE = ("seq:bigint,vehicle_id:string,line_name:string,station_name:string,destination_name:string,"
         "minutes_to_station:int,expected_arrival:timestamp,observed_at:timestamp,towards:string,expires_at:timestamp")
CLEAN = ("vehicle_id:string,line_name:string,station_name:string,destination_name:string,minutes_to_station:int,"
         "expected_arrival:timestamp,observed_at:timestamp,towards:string,expires_at:timestamp")
BOARD = ("line_name:string,vehicle_id:string,station_name:string,minutes_to_station:int,"
         "expected_arrival_local:timestamp_ntz,towards:string,destination_name:string")
PREDICTION = ("struct<vehicleId:string,lineName:string,stationName:string,destinationName:string,"
              "timeToStation:int,expectedArrival:string,timestamp:string,towards:string,timeToLive:string>")

SCHEMAS = {
    jobs.arrivals_board: BOARD,
    jobs.filter_line: TABLE,
    jobs.filter_live: TABLE,
    jobs.filter_imminent: TABLE,
    jobs.filter_expired: TABLE,
    jobs.rank_predictions: "seq:bigint,row_num:int",
    jobs.sort_by_recency: "seq:bigint,position:bigint",
    jobs.latest_per_stop: TABLE,
    jobs.board_columns: "seq:bigint," + BOARD,
    jobs.to_local_time: "seq:bigint,expected_local:timestamp_ntz,observed_local:timestamp_ntz,expires_local:timestamp_ntz",
    jobs.as_of_clock: "tick_id:bigint,as_of:timestamp,as_of_local:timestamp_ntz,as_of_text:string",
    jobs.normalize_towards: "seq:bigint,towards:string",
    jobs.clean_arrivals: "msg_id:bigint,pos:int," + CLEAN,
    jobs.decode_payload: "msg_id:bigint,json_str:string",
    jobs.parse_payload: f"msg_id:bigint,predictions:array<{PREDICTION}>",
    jobs.explode_predictions: f"msg_id:bigint,pos:int,prediction:{PREDICTION}",
    jobs.project_fields: ("msg_id:bigint,pos:int,vehicleId:string,lineName:string,stationName:string,"
                          "destinationName:string,timeToStation:int,expectedArrival:string,timestamp:string,"
                          "towards:string,timeToLive:string"),
    jobs.strip_zulu: "msg_id:bigint,pos:int,expected_text:string,observed_text:string,expires_text:string",
    jobs.parse_timestamps: "msg_id:bigint,pos:int,expected_arrival:timestamp,observed_at:timestamp,expires_at:timestamp",
    jobs.seconds_to_minutes_job: "msg_id:bigint,pos:int,seconds:int,minutes:int",
    jobs.serialize_rows: "msg_id:bigint,pos:int,value:string",
    jobs.validate_rows_job: "msg_id:bigint,pos:int,valid:boolean,reject_reason:string",
    jobs.clean_wire_roundtrip: "msg_id:bigint,pos:int," + CLEAN,
    jobs.redact_fetch_errors: "msg_id:bigint,line_requested:string,error_text:string",
    jobs.union_feeds: ("msg_id:bigint,topic_partition:int,topic_offset:bigint,published_at:timestamp,"
                       "line_requested:string,fetch_error:string,value:binary"),
    jobs.feed_health: "line_requested:string,messages:bigint,failed:bigint,empty:bigint,predictions:bigint,valid:bigint",
    jobs.clean_stream_scan: "msg_id:bigint," + CLEAN,
    jobs.dedup_keep_first: "msg_id:bigint,pos:int," + CLEAN,
    jobs.insert_if_absent: "msg_id:bigint," + CLEAN,
    jobs.key_conflicts: ("msg_id:bigint,vehicle_id:string,station_name:string,expected_arrival:timestamp,"
                         "stored_seq:bigint,stored_line_name:string,incoming_line_name:string,same_line:boolean"),
    jobs.reject_summary: "line_name:string,rows:bigint,rejected:bigint,missing:bigint,too_long:bigint",
    jobs.table_sink: TABLE,
    jobs.table_scan: TABLE,
    jobs.purge_expired: TABLE,
    jobs.rebuild_arrivals_table: TABLE,
    jobs.feed_to_board: BOARD,
    stream_jobs.raw_sink: "msg_id:bigint,value:binary",
    stream_jobs.raw_stream_scan: "msg_id:bigint,topic_partition:int,topic_offset:bigint,published_at:timestamp,value:binary",
    stream_jobs.stream_clean: "msg_id:bigint,pos:int," + CLEAN,
    stream_jobs.clean_sink: "msg_id:bigint,pos:int,value:string",
    stream_jobs.store_clean_stream: TABLE,
    stream_jobs.stream_dedup: "msg_id:bigint," + CLEAN,
    stream_jobs.stream_dedup_watermark: "msg_id:bigint," + CLEAN,
    stream_jobs.stream_expiry: "tick_id:bigint,as_of:timestamp,deleted:bigint,remaining:bigint",
    stream_jobs.stream_board: "tick_id:bigint," + BOARD,
    stream_jobs.store_with_expiry: TABLE,
    stream_jobs.store_purge_log: "tick_id:bigint,as_of:timestamp,inserted:bigint,deleted:bigint,remaining:bigint",
    stream_jobs.raw_topic_headers: "msg_id:bigint,value:binary,line_requested:string,fetch_error:string",
    jobs.ghost_buses: "line_name:string,station_name:string,came:bigint,ghosts:bigint,unknown:bigint",
    stream_jobs.stream_feed_to_board: "tick_id:bigint," + BOARD,
}


@pytest.mark.parametrize("job", list(SCHEMAS), ids=lambda j: j.__name__)
def test_output_schema(spark, job):
    df = job(spark, str(data_root() / "odd"))
    assert df.schema.simpleString() == f"struct<{SCHEMAS[job]}>"
