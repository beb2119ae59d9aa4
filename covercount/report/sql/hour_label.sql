printf('%02d시', floor(reservation_time / 3600)::INTEGER)
