"""Output tables of the experiment jobs, partitioned by experiment."""

from appvitals.sources.warehouse import TableSpec

READOUT = TableSpec(
    "experiment_readout",
    "experiment_id bigint, n_control bigint, n_test bigint, ctr_control double, ctr_test double, "
    "p_ctr double, p_linearized double, verdict string",
    partition_by=("experiment_id",),
    summary=True,
    filled="verdict",
)

CONFLICTS = TableSpec(
    "experiment_conflicts",
    "experiment_id bigint, user_id bigint",
    partition_by=("experiment_id",),
    filled="user_id",
)

USER_METRICS = TableSpec(
    "experiment_user_metrics",
    "experiment_id bigint, user_id bigint, exp_group int, views bigint, likes bigint, "
    "ctr double, linearized double",
    partition_by=("experiment_id",),
    filled="user_id",
)
