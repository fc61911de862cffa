-- The source tables' columns with their types, length limits and other constraints.
SELECT * FROM (VALUES
    ('customers', 'customer_id', 'id', NULL, true, false, NULL),
    ('customers', 'first_name', 'text', 50, true, false, NULL),
    ('customers', 'last_name', 'text', 50, true, false, NULL),
    ('customers', 'email', 'text', 120, true, false, NULL),
    ('customers', 'phone', 'text', 20, false, false, NULL),
    ('customers', 'date_of_birth', 'date', NULL, false, false, NULL),
    ('customers', 'address', 'text', 200, false, false, NULL),
    ('customers', 'city', 'text', 80, false, false, NULL),
    ('customers', 'state', 'text', 80, false, false, NULL),
    ('customers', 'country', 'text', 80, false, false, NULL),
    ('customers', 'created_at', 'time', NULL, true, true, NULL),
    ('customers', 'updated_at', 'time', NULL, true, true, NULL),
    ('accounts', 'account_id', 'id', NULL, true, false, NULL),
    ('accounts', 'customer_id', 'id', NULL, true, false, NULL),
    ('accounts', 'account_type', 'text', 20, true, false, ['CHECKING', 'SAVINGS', 'CREDIT']),
    ('accounts', 'account_status', 'text', 20, true, true, ['ACTIVE', 'CLOSED', 'FROZEN']),
    ('accounts', 'balance', 'money', NULL, true, true, NULL),
    ('accounts', 'currency', 'text', 3, true, true, NULL),
    ('accounts', 'opened_at', 'time', NULL, true, true, NULL),
    ('accounts', 'updated_at', 'time', NULL, true, true, NULL),
    ('transactions', 'transaction_id', 'id', NULL, true, false, NULL),
    ('transactions', 'account_id', 'id', NULL, true, false, NULL),
    ('transactions', 'transaction_type', 'text', 20, true, false,
        ['DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT']),
    ('transactions', 'amount', 'money', NULL, true, false, NULL),
    ('transactions', 'merchant', 'text', 120, false, false, NULL),
    ('transactions', 'status', 'text', 20, true, true, ['COMPLETED', 'PENDING', 'FAILED']),
    ('transactions', 'transaction_ts', 'time', NULL, true, true, NULL)
) AS c(table_name, column_name, kind, max_length, required, has_default, allowed)
