-- Every payment code of the seed.
SELECT payment_type, payment_type_name FROM payment_seed
