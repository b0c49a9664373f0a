SELECT * FROM (VALUES (1, 'CREATED', 'Created, not yet paid', false), (2, 'PAID', 'Paid, not yet delivered', true),
                      (3, 'FULFILLED', 'Delivered or bought in store', true), (4, 'CANCELLED', 'Cancelled', false),
                      (5, 'REFUNDED', 'Delivered, then refunded', false)) t(status_key, status, description, is_sale)
