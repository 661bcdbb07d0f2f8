-- The declared payment types.
('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
