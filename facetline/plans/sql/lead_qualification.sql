-- Current leads, whether they are qualified, and where they chat.
select name as lead_id, coalesce(qualification_status = 'Qualified', false) or qualified_on is not null as is_qualified, lead_owner as owner,
       pancake_data.page_id as page_id, pancake_data.conversation_id as conversation_id
from (select * from leads where name is not null qualify row_number() over (partition by name order by modified desc, _db_updated_at desc) = 1) l
where not exists (select 1 from deleted_docs where deleted_doctype = 'Lead' and coalesce(restored, 0) = 0 and deleted_name = l.name)
