"""DuckDB SQL for the daily link counts. The other streams converge to their batch jobs' output."""

from genestrata.functions.sql import parse_number
from genestrata.network.sql import VALID_LINKS

LINK_DAILY_COUNTS = f"""
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS received_links,
       count(valid.link_seq) AS valid_links,
       count(*) FILTER (valid.score >= 0.4) AS confident_links,
       count(valid.link_seq) FILTER ({parse_number("received.score")} IS NULL) AS unscored_links
FROM protein_links received LEFT JOIN ({VALID_LINKS}) valid ON valid.link_seq = received.link_seq
GROUP BY 1
"""
