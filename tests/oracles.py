"""Every job with an exact result, paired with the DuckDB SQL stating that result."""

from opsframe.plans import  inventory, logs, network, overview, school, storage, telemetry

ORACLES = {
    "school_load": (school.school_load, school.SCHOOL_LOAD_SQL),
    "school_children_roster": (school.school_children_roster, school.SCHOOL_CHILDREN_ROSTER_SQL),
    "school_parent_fees": (school.school_parent_fees, school.SCHOOL_PARENT_FEES_SQL),
    "school_institution_child_counts": (school.school_institution_child_counts,
                                        school.SCHOOL_INSTITUTION_CHILD_COUNTS_SQL),
    "school_table_census": (school.school_table_census, school.SCHOOL_TABLE_CENSUS_SQL),
    "mask_children": (school.mask_children, school.MASK_CHILDREN_SQL),
    "mask_institutions": (school.mask_institutions, school.MASK_INSTITUTIONS_SQL),
    "children_class_mismatch": (school.children_class_mismatch, school.CHILDREN_CLASS_MISMATCH_SQL),
    "class_sizes": (school.class_sizes, school.CLASS_SIZES_SQL),
    "school_enrolment_load": (school.school_enrolment_load, school.SCHOOL_ENROLMENT_LOAD_SQL),
    "instance_hours_daily": (inventory.instance_hours_daily, inventory.INSTANCE_HOURS_DAILY_SQL),
    "backup_cleanup": (storage.backup_cleanup, storage.BACKUP_CLEANUP_SQL),
    "server_error_load": (overview.server_error_load, overview.SERVER_ERROR_LOAD_SQL),
    "log_archive_daily": (logs.log_archive_daily, logs.LOG_ARCHIVE_DAILY_SQL),
    "log_search": (logs.log_search, logs.LOG_SEARCH_SQL),
    "parse_probe_log": (logs.parse_probe_log, logs.PARSE_PROBE_LOG_SQL),
    "http_status_by_host_hourly": (logs.http_status_by_host_hourly, logs.HTTP_STATUS_BY_HOST_HOURLY_SQL),
    "top_client_ips": (logs.top_client_ips, logs.TOP_CLIENT_IPS_SQL),
    "log_event_sequence": (logs.log_event_sequence, logs.LOG_EVENT_SEQUENCE_SQL),
    "ssh_failures_daily": (logs.ssh_failures_daily, logs.SSH_FAILURES_DAILY_SQL),
    "ssh_accepted_logins_daily": (logs.ssh_accepted_logins_daily, logs.SSH_ACCEPTED_LOGINS_DAILY_SQL),
    "log_ship": (logs.log_ship, logs.LOG_SHIP_SQL),
    "log_volume_stream": (logs.log_volume_stream, logs.LOG_VOLUME_STREAM_SQL),
    "website_probe_log": (telemetry.website_probe_log, telemetry.WEBSITE_PROBE_LOG_SQL),
    "probe_uptime_daily": (telemetry.probe_uptime_daily, telemetry.PROBE_UPTIME_DAILY_SQL),
    "probe_incidents": (telemetry.probe_incidents, telemetry.PROBE_INCIDENTS_SQL),
    "host_resource_report": (telemetry.host_resource_report, telemetry.HOST_RESOURCE_REPORT_SQL),
    "top_processes_cpu": (telemetry.top_processes_cpu, telemetry.TOP_PROCESSES_CPU_SQL),
    "top_processes_mem": (telemetry.top_processes_mem, telemetry.TOP_PROCESSES_MEM_SQL),
    "counter_rates": (telemetry.counter_rates, telemetry.COUNTER_RATES_SQL),
    "service_availability_daily": (telemetry.service_availability_daily,
                                   telemetry.SERVICE_AVAILABILITY_DAILY_SQL),
    "request_totals_by_job_hourly": (telemetry.request_totals_by_job_hourly,
                                     telemetry.REQUEST_TOTALS_BY_JOB_HOURLY_SQL),
    "metric_rollup_stream": (telemetry.metric_rollup_stream, telemetry.METRIC_ROLLUP_STREAM_SQL),
    "firewall_audit": (network.firewall_audit, network.FIREWALL_AUDIT_SQL),
    "denied_flow_sources": (network.denied_flow_sources, network.DENIED_FLOW_SOURCES_SQL),
    "flow_subnet_lookup": (network.flow_subnet_lookup, network.FLOW_SUBNET_LOOKUP_SQL),
    "flow_bytes_by_subnet": (network.flow_bytes_by_subnet, network.FLOW_BYTES_BY_SUBNET_SQL),
    "subnet_cidr_profile": (network.subnet_cidr_profile, network.SUBNET_CIDR_PROFILE_SQL),
    "subnet_plan": (network.subnet_plan, network.SUBNET_PLAN_SQL),
    "flow_traffic_by_port": (network.flow_traffic_by_port, network.FLOW_TRAFFIC_BY_PORT_SQL),
    "resource_current_state": (inventory.resource_current_state, inventory.RESOURCE_CURRENT_STATE_SQL),
    "inventory_role_groups": (inventory.inventory_role_groups, inventory.INVENTORY_ROLE_GROUPS_SQL),
    "merged_resource_tags": (inventory.merged_resource_tags, inventory.MERGED_RESOURCE_TAGS_SQL),
    "latest_base_image": (inventory.latest_base_image, inventory.LATEST_BASE_IMAGE_SQL),
    "stack_drift_status": (inventory.stack_drift_status, inventory.STACK_DRIFT_STATUS_SQL),
    "stack_drift_properties": (inventory.stack_drift_properties, inventory.STACK_DRIFT_PROPERTIES_SQL),
    "resources_by_kind_state": (inventory.resources_by_kind_state, inventory.RESOURCES_BY_KIND_STATE_SQL),
    "resource_tag_conflicts": (inventory.resource_tag_conflicts, inventory.RESOURCE_TAG_CONFLICTS_SQL),
}
