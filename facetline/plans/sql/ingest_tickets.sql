-- Current help-desk record per id.
select * exclude (rn) from (
  select *, row_number() over (partition by record_id
                               order by _db_updated_at desc nulls last, completed_time desc nulls last,
                                        completed_at desc nulls last) as rn
  from tickets where record_id is not null) where rn = 1
