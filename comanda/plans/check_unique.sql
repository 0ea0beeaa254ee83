-- Rows breaking a uniqueness rule: all but the smallest id of each (folded) key group.
select 'menu_categories' as "table", id, 'id' as "column", 'unique' as rule from (select id, row_number() over (partition by id order by id) as rn from menu_categories where id is not null) where rn > 1
union all
select 'menu_categories' as "table", id, 'name' as "column", 'unique' as rule from (select id, row_number() over (partition by strip_accents(lower(name)) order by id) as rn from menu_categories where name is not null) where rn > 1
union all
select 'menu_products' as "table", id, 'id' as "column", 'unique' as rule from (select id, row_number() over (partition by id order by id) as rn from menu_products where id is not null) where rn > 1
union all
select 'menu_products' as "table", id, 'id_key' as "column", 'unique' as rule from (select id, row_number() over (partition by strip_accents(lower(id_key)) order by id) as rn from menu_products where id_key is not null) where rn > 1
union all
select 'menu_products' as "table", id, 'sku' as "column", 'unique' as rule from (select id, row_number() over (partition by strip_accents(lower(sku)) order by id) as rn from menu_products where sku is not null) where rn > 1
union all
select 'dining_tables' as "table", id, 'id' as "column", 'unique' as rule from (select id, row_number() over (partition by id order by id) as rn from dining_tables where id is not null) where rn > 1
union all
select 'dining_tables' as "table", id, 'number' as "column", 'unique' as rule from (select id, row_number() over (partition by strip_accents(lower(number)) order by id) as rn from dining_tables where number is not null) where rn > 1
union all
select 'staff_members' as "table", id, 'id' as "column", 'unique' as rule from (select id, row_number() over (partition by id order by id) as rn from staff_members where id is not null) where rn > 1
union all
select 'pos_orders' as "table", id, 'id' as "column", 'unique' as rule from (select id, row_number() over (partition by id order by id) as rn from (select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1) where id is not null) where rn > 1
union all
select 'pos_orders' as "table", id, 'order_number' as "column", 'unique' as rule from (select id, row_number() over (partition by strip_accents(lower(order_number)) order by id) as rn from (select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1) where order_number is not null) where rn > 1
union all
select 'order_lines' as "table", id, 'id' as "column", 'unique' as rule from (select id, row_number() over (partition by id order by id) as rn from (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1) where id is not null) where rn > 1
union all
select 'pos_payments' as "table", id, 'id' as "column", 'unique' as rule from (select id, row_number() over (partition by id order by id) as rn from (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1) where id is not null) where rn > 1
union all
select 'pos_payments' as "table", id, 'payment_number' as "column", 'unique' as rule from (select id, row_number() over (partition by strip_accents(lower(payment_number)) order by id) as rn from (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1) where payment_number is not null) where rn > 1
