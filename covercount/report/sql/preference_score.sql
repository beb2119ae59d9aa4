printf('%.1f', (greatest(avg_occupancy, 0)::DOUBLE * 0.5::DOUBLE
    + sold_out_rate::DOUBLE * 0.3::DOUBLE + speed_score::DOUBLE * 0.2::DOUBLE) / 10)::DOUBLE
