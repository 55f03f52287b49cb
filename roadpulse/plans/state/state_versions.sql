-- Each road's stored state, without an epoch, and the state that each epoch would write for it.
SELECT *, NULL::BIGINT AS epoch_id FROM ${state_decode}
UNION ALL
SELECT segment_id, if(isnan(avg_speed), NULL, round_even(avg_speed::DOUBLE * 100, 0) / 100), coalesce(vehicle_count, 0),
    coalesce(status, 'unknown'), window_end::TIMESTAMP, epoch_id
FROM status_updates
QUALIFY row_number() OVER (
    PARTITION BY epoch_id, segment_id ORDER BY window_end DESC, vehicle_count DESC, avg_speed DESC, status DESC
) = 1
