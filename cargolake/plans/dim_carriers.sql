SELECT DISTINCT carrier AS carrier_id, orig_port_cd AS origin_port, dest_port_cd AS destination_port, tpt_day_cnt
FROM freight_rates
