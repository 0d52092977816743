SELECT * FROM ordered
