-- Sales-team members of current ERP orders who are named.
select erp_order_id, name as order_sales_team_id, sales_person, allocated_percentage, allocated_amount, incentives, order_total_percentage from teams
