"""DataFrame-to-DataFrame operators: parsing, traffic, windows, lockouts and data quality."""

from accesslens.operators.combined import all_source_events, blocked_requests_all_sources
from accesslens.operators.lockout import (
    DEFAULT_POLICY,
    LockoutPolicy,
    blocked_events,
    blocked_requests,
    lockouts_for_policies,
    login_attempts,
    login_lockouts,
)
from accesslens.operators.parse import (
    filter_methods,
    malformed_lines,
    parse_access_log,
    render_log_lines,
    split_request,
    with_event_time,
    with_time_label,
)
from accesslens.operators.ranking import global_rank, top_k, top_k_per_group
from accesslens.operators.traffic import (
    busiest_clock_hours,
    bytes_per_resource,
    requests_by_hour_of_day,
    requests_per_host,
    requests_per_host_per_hour,
    requests_per_hour,
    requests_per_server_per_hour,
    resource_bandwidth_rate,
    top_hosts,
    top_hosts_per_day,
    top_resources,
    top_resources_by_requests,
    top_resources_per_day,
)

__all__ = [name for name in dir() if not name.startswith("_")]
