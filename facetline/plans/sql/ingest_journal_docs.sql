-- Current accounting document per id.
select * exclude (rn) from (
  select *, row_number() over (partition by id order by _db_updated_at desc nulls last) as rn
  from journal_docs where id is not null) where rn = 1
