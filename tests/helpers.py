import collections
import datetime as dt
import math

import duckdb

PAGE_HITS = "user_id string, page_name string, function_name string, enter_time string, exit_time string, platform string, log_date date"
MEMBERS = ("user_id string, user_name string, user_type int, member_code string, account string, phone string, "
           "registered_at timestamp_ntz, province string, city string, area string")
LOGINS = ("user_id string, login_time timestamp_ntz, device string, screen string, network string, province string, "
          "city string, area string, street string, lng double, lat double")
FEED = "topic string, kafka_partition int, kafka_offset bigint, received_at timestamp_ntz, value string"
POSTS = ("post_id bigint, kind string, parent_id bigint, creator_id string, tags string, content string, picture string, "
         "created_at timestamp_ntz, updated_at timestamp_ntz")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(df):
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(root, sql):
    con = duckdb.connect()
    import os
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, collections.Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def ts(text):
    return dt.datetime.fromisoformat(text)
