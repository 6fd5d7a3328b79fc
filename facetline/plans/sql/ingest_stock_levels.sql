-- Current stock per (location, variant): latest reading, larger quantities on ties.
select * exclude (rn) from (
  select *, row_number() over (partition by loc_id, variant_id
                               order by _db_updated_at desc nulls last, qty_onhand desc nulls last,
                                        qty_available desc nulls last, qty_commited desc nulls last,
                                        qty_incoming desc nulls last) as rn
  from stock_levels where loc_id is not null and variant_id is not null) where rn = 1
