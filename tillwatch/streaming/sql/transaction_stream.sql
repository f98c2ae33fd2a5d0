SELECT seq, make_timestamp(epoch_us(received_at)) AS received_at, payload FROM pos_messages
