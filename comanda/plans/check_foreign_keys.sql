-- Child rows whose non-null reference has no parent.
select 'menu_products' as "table", c.id, 'category_id' as "column", 'foreign_key' as rule from menu_products c where c.category_id is not null and not exists (select 1 from menu_categories p where p.id = c.category_id)
union all
select 'pos_orders' as "table", c.id, 'table_id' as "column", 'foreign_key' as rule from (select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1) c where c.table_id is not null and not exists (select 1 from dining_tables p where p.id = c.table_id)
union all
select 'order_lines' as "table", c.id, 'order_id' as "column", 'foreign_key' as rule from (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1) c where c.order_id is not null and not exists (select 1 from pos_orders p where p.id = c.order_id)
union all
select 'order_lines' as "table", c.id, 'product_id' as "column", 'foreign_key' as rule from (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1) c where c.product_id is not null and not exists (select 1 from menu_products p where p.id = c.product_id)
union all
select 'pos_payments' as "table", c.id, 'order_id' as "column", 'foreign_key' as rule from (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1) c where c.order_id is not null and not exists (select 1 from pos_orders p where p.id = c.order_id)
