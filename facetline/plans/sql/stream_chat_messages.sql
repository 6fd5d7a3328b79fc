-- Current message per (id, conversation, page): the newest replay.
select * exclude (rn) from (
  select *, row_number() over (partition by id, conversation_id, page_id
                               order by _db_updated_at desc nulls last) as rn
  from chat_messages where id is not null and conversation_id is not null and page_id is not null)
where rn = 1
