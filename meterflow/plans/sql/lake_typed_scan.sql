SELECT * FROM typed_full
