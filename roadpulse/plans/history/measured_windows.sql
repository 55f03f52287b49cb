SELECT *, avg_speed::DOUBLE AS speed FROM ${history_compact} WHERE vehicle_count > 0 AND isfinite(avg_speed)
