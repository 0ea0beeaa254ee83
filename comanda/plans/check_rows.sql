-- Every row-rule violation (not_null, not_blank, non_negative, min_one, enum, max_length) per current row.
select 'menu_categories' as "table", id, 'name' as "column", 'not_null' as rule from menu_categories where name is null
union all
select 'menu_categories' as "table", id, 'name' as "column", 'not_blank' as rule from menu_categories where regexp_matches(name, '^\s*$')
union all
select 'menu_categories' as "table", id, 'name' as "column", 'max_length' as rule from menu_categories where length(name) > 50
union all
select 'menu_categories' as "table", id, 'display_name' as "column", 'max_length' as rule from menu_categories where length(display_name) > 100
union all
select 'menu_categories' as "table", id, 'color' as "column", 'max_length' as rule from menu_categories where length(color) > 7
union all
select 'menu_categories' as "table", id, 'icon' as "column", 'max_length' as rule from menu_categories where length(icon) > 50
union all
select 'menu_products' as "table", id, 'name' as "column", 'not_null' as rule from menu_products where name is null
union all
select 'menu_products' as "table", id, 'price' as "column", 'not_null' as rule from menu_products where price is null
union all
select 'menu_products' as "table", id, 'category_id' as "column", 'not_null' as rule from menu_products where category_id is null
union all
select 'menu_products' as "table", id, 'name' as "column", 'not_blank' as rule from menu_products where regexp_matches(name, '^\s*$')
union all
select 'menu_products' as "table", id, 'price' as "column", 'non_negative' as rule from menu_products where price < 0
union all
select 'menu_products' as "table", id, 'name' as "column", 'max_length' as rule from menu_products where length(name) > 150
union all
select 'menu_products' as "table", id, 'id_key' as "column", 'max_length' as rule from menu_products where length(id_key) > 50
union all
select 'menu_products' as "table", id, 'sku' as "column", 'max_length' as rule from menu_products where length(sku) > 50
union all
select 'menu_products' as "table", id, 'image_url' as "column", 'max_length' as rule from menu_products where length(image_url) > 500
union all
select 'dining_tables' as "table", id, 'number' as "column", 'not_null' as rule from dining_tables where number is null
union all
select 'dining_tables' as "table", id, 'status' as "column", 'enum' as rule from dining_tables where status not in ('available', 'occupied', 'reserved', 'cleaning')
union all
select 'dining_tables' as "table", id, 'number' as "column", 'max_length' as rule from dining_tables where length(number) > 10
union all
select 'dining_tables' as "table", id, 'name' as "column", 'max_length' as rule from dining_tables where length(name) > 50
union all
select 'dining_tables' as "table", id, 'section' as "column", 'max_length' as rule from dining_tables where length(section) > 50
union all
select 'staff_members' as "table", id, 'name' as "column", 'not_null' as rule from staff_members where name is null
union all
select 'staff_members' as "table", id, 'role' as "column", 'not_null' as rule from staff_members where role is null
union all
select 'staff_members' as "table", id, 'role' as "column", 'enum' as rule from staff_members where role not in ('supervisor', 'empleado')
union all
select 'staff_members' as "table", id, 'name' as "column", 'max_length' as rule from staff_members where length(name) > 100
union all
select 'pos_orders' as "table", id, 'order_number' as "column", 'not_null' as rule from (select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1) where order_number is null
union all
select 'pos_orders' as "table", id, 'type' as "column", 'enum' as rule from (select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1) where type not in ('dine_in', 'takeout', 'delivery')
union all
select 'pos_orders' as "table", id, 'status' as "column", 'enum' as rule from (select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1) where status not in ('open', 'in_progress', 'ready', 'delivered', 'paid', 'cancelled')
union all
select 'pos_orders' as "table", id, 'order_number' as "column", 'max_length' as rule from (select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1) where length(order_number) > 20
union all
select 'pos_orders' as "table", id, 'customer_name' as "column", 'max_length' as rule from (select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1) where length(customer_name) > 100
union all
select 'order_lines' as "table", id, 'order_id' as "column", 'not_null' as rule from (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1) where order_id is null
union all
select 'order_lines' as "table", id, 'product_id' as "column", 'not_null' as rule from (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1) where product_id is null
union all
select 'order_lines' as "table", id, 'product_name' as "column", 'not_null' as rule from (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1) where product_name is null
union all
select 'order_lines' as "table", id, 'unit_price' as "column", 'not_null' as rule from (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1) where unit_price is null
union all
select 'order_lines' as "table", id, 'quantity' as "column", 'not_null' as rule from (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1) where quantity is null
union all
select 'order_lines' as "table", id, 'subtotal' as "column", 'not_null' as rule from (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1) where subtotal is null
union all
select 'order_lines' as "table", id, 'quantity' as "column", 'min_one' as rule from (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1) where quantity < 1
union all
select 'order_lines' as "table", id, 'status' as "column", 'enum' as rule from (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1) where status not in ('pending', 'preparing', 'ready', 'served', 'cancelled')
union all
select 'order_lines' as "table", id, 'product_name' as "column", 'max_length' as rule from (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1) where length(product_name) > 150
union all
select 'order_lines' as "table", id, 'notes' as "column", 'max_length' as rule from (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1) where length(notes) > 300
union all
select 'pos_payments' as "table", id, 'order_id' as "column", 'not_null' as rule from (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1) where order_id is null
union all
select 'pos_payments' as "table", id, 'payment_number' as "column", 'not_null' as rule from (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1) where payment_number is null
union all
select 'pos_payments' as "table", id, 'method' as "column", 'not_null' as rule from (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1) where method is null
union all
select 'pos_payments' as "table", id, 'amount_paid' as "column", 'not_null' as rule from (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1) where amount_paid is null
union all
select 'pos_payments' as "table", id, 'method' as "column", 'enum' as rule from (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1) where method not in ('cash', 'card', 'transfer', 'mixed')
union all
select 'pos_payments' as "table", id, 'status' as "column", 'enum' as rule from (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1) where status not in ('pending', 'completed', 'refunded', 'cancelled')
union all
select 'pos_payments' as "table", id, 'payment_number' as "column", 'max_length' as rule from (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1) where length(payment_number) > 20
union all
select 'pos_payments' as "table", id, 'reference' as "column", 'max_length' as rule from (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1) where length(reference) > 100
