-- Credits of accrual (214) and payable (331) accounts from each document's first line.
with cur as (
  select * from (
    select *, row_number() over (partition by id order by _db_updated_at desc) as rn
    from journal_docs where id is not null) where rn = 1),
first_line as (select data_details[1] as l from cur where len(data_details) > 0)
select last_day(l.posted_date + interval 1 month)::date as period_end,
       case when l.account_number like '214%' then '214' else '331' end as account_group,
       sum(l.credit_amount)::decimal(20,4) as credit,
       count(*) as line_count
from first_line
where l.account_number like '214%' or l.account_number like '331%'
group by all
