WITH unchecked AS ${sales}
SELECT * FROM ${served}
